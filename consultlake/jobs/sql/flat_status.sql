-- uses: landed
SELECT DISTINCT status AS raw_status, lower(coalesce(status, 'unknown')) AS status FROM flat
