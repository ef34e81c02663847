-- uses: landed
SELECT 'feed' AS kind, body_id, run_id, portal_id, http_status, problem AS reason FROM fchk WHERE problem IS NOT NULL
UNION ALL
SELECT 'project', body_id, run_id, portal_id, http_status, problem FROM pchk WHERE problem IS NOT NULL
