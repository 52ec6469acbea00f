-- The average is worked out in whole hundred-millionths, as decimals would divide as doubles.
WITH totals AS (
    SELECT count(DISTINCT order_id)::HUGEINT AS orders,
           replace(sum(revenue) FILTER (order_id IS NOT NULL)::VARCHAR, '.', '')::HUGEINT AS worth
    FROM basic_gold_build
)
SELECT 'total_revenue' AS metric, round(coalesce(sum(revenue), 0), 2) AS value
FROM basic_gold_build
UNION ALL SELECT 'total_orders', orders::BIGINT FROM totals
UNION ALL
SELECT 'average_order_value',
       (sign(worth) * ((abs(worth) + orders * 500000) // (orders * 1000000)))::DECIMAL(32, 0) * 0.01
FROM totals
