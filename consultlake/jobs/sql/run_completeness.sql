-- uses: landed
, m AS (SELECT run_id, count(*) AS manifest_rows, bool_or(outcome = 'complete') AS complete
        FROM run_manifests GROUP BY run_id),
b AS (SELECT run_id, count(*) AS bodies FROM (SELECT run_id FROM fb UNION ALL SELECT run_id FROM pb) GROUP BY run_id),
q AS (SELECT run_id, count(*) AS invalid_bodies FROM (
        SELECT run_id FROM fchk WHERE problem IS NOT NULL UNION ALL SELECT run_id FROM pchk WHERE problem IS NOT NULL)
      GROUP BY run_id),
h AS (SELECT run_id, count(*) AS homepages FROM hp GROUP BY run_id),
runs AS (SELECT run_id FROM m UNION SELECT run_id FROM b UNION SELECT run_id FROM h)
SELECT r.run_id, coalesce(m.manifest_rows, 0) AS manifest_rows, coalesce(m.complete, false) AS complete,
       coalesce(b.bodies, 0) AS bodies, coalesce(q.invalid_bodies, 0) AS invalid_bodies,
       coalesce(h.homepages, 0) AS homepages
FROM runs r LEFT JOIN m USING (run_id) LEFT JOIN b USING (run_id) LEFT JOIN q USING (run_id) LEFT JOIN h USING (run_id)
