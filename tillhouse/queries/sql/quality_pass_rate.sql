SELECT coalesce(q.dataset, 'all') AS dataset, count(*) AS checks,
       count(*) FILTER (NOT passed) AS failed_checks,
       count(*) FILTER (passed) / count(*) AS pass_rate, sum(failed_rows)::BIGINT AS failed_rows
FROM quality_report q
GROUP BY ROLLUP (q.dataset)
