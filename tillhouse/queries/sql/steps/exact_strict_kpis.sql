SELECT 'total_revenue' AS metric, round(coalesce(sum(revenue), 0), 2) AS value
FROM strict_gold_build
UNION ALL SELECT 'total_orders', count(DISTINCT order_id) FROM strict_gold_build
UNION ALL SELECT 'rejected_rows', count(*) FROM strict_quarantine
