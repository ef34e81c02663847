-- uses: landed
, agg AS (
  SELECT run_id, portal_id, max(TRY_CAST(json_extract_string(body, '$.meta.total') AS DOUBLE)) AS total,
         max(per_page) AS per_page, count(DISTINCT page) AS valid_pages
  FROM pchk WHERE problem IS NULL GROUP BY run_id, portal_id)
SELECT run_id, portal_id, greatest(coalesce(ceil(total / per_page), 1), 1)::BIGINT AS expected_pages,
       valid_pages::BIGINT AS valid_pages
FROM agg WHERE valid_pages < greatest(coalesce(ceil(total / per_page), 1), 1)
