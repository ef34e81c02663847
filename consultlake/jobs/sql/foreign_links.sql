-- uses: landed
, joined AS (
  SELECT f.*, regexp_replace(po.portal, '^https://', '') AS portal_host,
         CASE WHEN strpos(f.url, '://') > 0 THEN regexp_extract(f.url, '://([^/?#:]*)', 1) END AS host
  FROM flat f LEFT JOIN portals po ON po.portal_id = f.portal_id)
SELECT body_id, position, run_id, portal_id, url,
       CASE WHEN url IS NULL THEN 'missing' ELSE 'other_host' END AS reason
FROM joined
WHERE url IS NULL OR host IS NULL OR portal_host IS NULL OR lower(host) <> lower(portal_host)
