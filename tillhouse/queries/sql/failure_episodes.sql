WITH ingests AS (
    SELECT *, row_number() OVER (PARTITION BY job_name, dataset ORDER BY started_at, batch_id)
        AS turn
    FROM audit_trail
    WHERE stage = 'bronze'
), episodes AS (
    SELECT job_name, dataset, arg_min(batch_id, turn) AS first_batch_id,
           min(started_at) AS failed_at, count(*) AS attempts, max(turn) + 1 AS next_turn
    FROM (
        SELECT *, turn - row_number() OVER (PARTITION BY job_name, dataset ORDER BY turn) AS series
        FROM ingests
        WHERE status = 'FAILED'
    )
    GROUP BY job_name, dataset, series
)
SELECT e.job_name, e.dataset, first_batch_id, failed_at, attempts, completed_at AS recovered_at,
       (epoch_us(completed_at) - epoch_us(failed_at)) / 1e6 AS outage_seconds
FROM episodes e
LEFT JOIN ingests i ON i.job_name = e.job_name AND i.dataset = e.dataset AND turn = next_turn
