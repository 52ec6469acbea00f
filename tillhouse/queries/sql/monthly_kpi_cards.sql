-- The average is worked out in whole hundred-millionths, as decimals would divide as doubles.
WITH months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, sum(revenue) AS revenue,
           count(*) AS orders, count(DISTINCT customer_id) AS buyers
    FROM strict_gold_build
    GROUP BY 1
)
SELECT m.*,
       ((replace(m.revenue::VARCHAR, '.', '')::HUGEINT + m.orders * 500000)
           // (m.orders * 1000000)) / 100 AS average_order_value,
       100 * ((m.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE) AS growth_pct
FROM months m
LEFT JOIN months b ON b.order_month = m.order_month - INTERVAL 1 MONTH
