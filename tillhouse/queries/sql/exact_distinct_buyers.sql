SELECT 'day' AS grain, order_date AS period_start, count(*) AS orders,
       count(DISTINCT customer_id) AS buyers
FROM strict_gold_build GROUP BY 2
UNION ALL
SELECT 'month', date_trunc('month', order_date)::DATE, count(*), count(DISTINCT customer_id)
FROM strict_gold_build GROUP BY 2
UNION ALL
SELECT 'total', NULL, count(*), count(DISTINCT customer_id) FROM strict_gold_build
