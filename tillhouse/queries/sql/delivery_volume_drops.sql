WITH loads AS (
    SELECT batch_id, job_name, dataset, input_rows, lag(batch_id) OVER runs AS previous_batch_id,
           lag(input_rows) OVER runs AS previous_rows
    FROM audit_trail
    WHERE stage = 'bronze' AND status = 'SUCCESS'
    WINDOW runs AS (PARTITION BY job_name, dataset ORDER BY started_at, batch_id)
)
SELECT *, 100 * (previous_rows - input_rows) / nullif(previous_rows, 0) AS drop_pct
FROM loads
WHERE 5 * (previous_rows - input_rows) > previous_rows
