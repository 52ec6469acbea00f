SELECT batch_id, min(job_name) AS job_name, min(started_at) AS started_at,
       max(completed_at) AS completed_at, count(*) AS records,
       count(*) FILTER (status = 'SKIPPED') AS skipped_datasets,
       sum(rejected_rows)::BIGINT AS rejected_rows,
       CASE WHEN bool_or(status = 'FAILED') THEN 'failed'
            WHEN list_has_all(list(dataset) FILTER (stage = 'silver' AND status = 'SUCCESS'),
                              ['customers', 'products', 'sales']) THEN 'complete'
            ELSE 'stopped' END AS outcome
FROM audit_trail
GROUP BY batch_id
