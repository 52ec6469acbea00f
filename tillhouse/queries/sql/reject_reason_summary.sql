SELECT dataset, reason, count(*) AS rejected_rows,
       count(*) FILTER (reason = coalesce(reasons, 'duplicate')) AS sole_reason_rows,
       100 * count(*) / any_value(input_rows) AS rejected_pct
FROM (
    SELECT *, unnest(string_split(coalesce(reasons, 'duplicate'), ',')) AS reason
    FROM strict_quarantine
)
JOIN strict_silver_build USING (dataset)
GROUP BY dataset, reason
