SELECT 'customer' AS grain, state, customer_id, count(*) AS orders, sum(revenue) AS revenue
FROM strict_gold_build GROUP BY state, customer_id
UNION ALL
SELECT 'state', state, NULL, count(*), sum(revenue) FROM strict_gold_build GROUP BY state
UNION ALL
SELECT 'total', NULL, NULL, count(*), coalesce(sum(revenue), 0) FROM strict_gold_build
