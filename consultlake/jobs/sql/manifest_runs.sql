SELECT run_id, min(started_at) AS started_at, min(written_at) AS first_written, max(written_at) AS last_written,
       count(*) AS copies,
       CASE WHEN bool_or(outcome = 'complete') THEN 'complete'
            ELSE arg_min(outcome, (-epoch_us(written_at), outcome)) END AS outcome
FROM run_manifests GROUP BY run_id
