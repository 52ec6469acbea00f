SELECT s.batch_id, s.job_name, s.dataset, s.reused_bronze_path,
       first(c.batch_id ORDER BY c.started_at DESC, c.batch_id DESC)
           FILTER (c.output_path = s.reused_bronze_path) AS origin_batch_id,
       first(c.batch_id ORDER BY c.started_at DESC, c.batch_id DESC) AS latest_batch_id,
       origin_batch_id <> latest_batch_id AS stale
FROM audit_trail s
LEFT JOIN audit_trail c ON c.stage = 'bronze' AND c.status = 'SUCCESS'
    AND c.job_name = s.job_name AND c.dataset = s.dataset AND c.started_at < s.started_at
WHERE s.stage = 'bronze' AND s.status = 'SKIPPED'
GROUP BY s.batch_id, s.job_name, s.dataset, s.reused_bronze_path
