SELECT source, count(*) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT * FROM published_listings d WHERE d.source = p.source)) AS distinct_rows,
       count(*) FILTER (WHERE name IS NULL) AS no_name, count(*) FILTER (WHERE url IS NULL) AS no_url,
       count(*) FILTER (WHERE publishdate IS NULL) AS no_publishdate,
       count(*) FILTER (WHERE expirydate IS NULL) AS no_expirydate,
       count(*) FILTER (WHERE status = 'open') AS open, count(*) FILTER (WHERE status = 'closed') AS closed
FROM published_listings p GROUP BY source
