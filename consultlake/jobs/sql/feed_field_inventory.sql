-- uses: landed
, fields AS (
  SELECT body_id, position, portal_id, unnest(json_keys(e)) AS field, e FROM felem)
SELECT field, count(*) AS records, count(DISTINCT portal_id) AS portals
FROM fields WHERE json_type(e, '$."' || field || '"') <> 'NULL'
GROUP BY field
