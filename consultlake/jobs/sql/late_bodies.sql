-- uses: landed
, mt AS (SELECT run_id, min(written_at) AS manifest_at FROM run_manifests GROUP BY run_id),
bodies AS (SELECT 'feed' AS kind, body_id, run_id, fetched_at FROM fb
           UNION ALL SELECT 'project', body_id, run_id, fetched_at FROM pb)
SELECT b.kind, b.body_id, b.run_id,
       floor((epoch_us(b.fetched_at) - epoch_us(m.manifest_at)) / 60000000)::BIGINT AS minutes_late
FROM bodies b JOIN mt m ON m.run_id = b.run_id WHERE b.fetched_at > m.manifest_at
