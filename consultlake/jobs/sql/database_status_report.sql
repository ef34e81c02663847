SELECT source, status, count(*) AS "rows" FROM published_listings
GROUP BY source, status ORDER BY source NULLS FIRST, status NULLS FIRST
