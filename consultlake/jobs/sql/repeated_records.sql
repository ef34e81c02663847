-- uses: landed
SELECT kind, body_id, id, run_id, portal_id, count(*) AS copies FROM (
  SELECT 'feed' AS kind, body_id, id, run_id, portal_id FROM flat
  UNION ALL SELECT 'project', body_id, id, run_id, portal_id FROM proj)
WHERE id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
