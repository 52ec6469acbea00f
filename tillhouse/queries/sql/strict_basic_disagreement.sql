SELECT order_id,
       CASE WHEN b.revenue IS NULL THEN 'only_strict' WHEN s.revenue IS NULL THEN 'only_basic'
            ELSE 'values' END AS difference,
       s.revenue AS strict_revenue, b.revenue AS basic_revenue
FROM strict_gold_build s
FULL JOIN basic_gold_build b USING (order_id)
WHERE (s.order_date, s.customer_id, s.product_id, s.quantity, s.unit_price)
    IS DISTINCT FROM (b.order_date, b.customer_id, b.product_id, b.quantity, b.unit_price)
