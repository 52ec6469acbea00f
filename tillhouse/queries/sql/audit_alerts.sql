SELECT job_name, dataset, completed_at::DATE AS alert_date,
       count(*) FILTER (status = 'FAILED') AS failed_records,
       sum(if(is_checked, input_rows, 0))::BIGINT AS checked_rows,
       sum(if(is_checked, t.invalid_rows, 0))::BIGINT AS invalid_rows,
       10 * sum(if(is_checked, t.invalid_rows, 0)) > checked_rows AS over_limit
FROM (SELECT *, stage = 'silver' AND invalid_rows IS NOT NULL AS is_checked FROM audit_trail) t
GROUP BY job_name, dataset, alert_date
HAVING failed_records > 0 OR over_limit
