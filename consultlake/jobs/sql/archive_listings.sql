SELECT source, name, description, status, agency, tags, region, url, publishdate, expirydate FROM published_listings
