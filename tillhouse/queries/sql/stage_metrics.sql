SELECT dataset, stage, count(*) AS records, count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'SKIPPED') AS skipped,
       count(*) FILTER (status = 'FAILED') AS failed,
       sum(input_rows)::BIGINT AS rows_processed, sum(rejected_rows)::BIGINT AS rows_rejected,
       100 * rows_rejected / nullif(rows_processed, 0) AS rejected_pct,
       sum(micros) / 1e6 AS total_seconds, max(micros) / 1e6 AS max_seconds
FROM audit_trail
GROUP BY dataset, stage
