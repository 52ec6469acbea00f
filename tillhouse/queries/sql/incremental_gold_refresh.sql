SELECT order_date, category, count(*) AS orders,
       sum(quantity::DECIMAL(38, 4) * s.unit_price) AS revenue
FROM cdc_merge s
JOIN strict_silver_customers USING (customer_id)
JOIN strict_silver_products USING (product_id)
WHERE order_date IS NOT NULL AND quantity > 0 AND s.unit_price > 0 AND category IS NOT NULL
GROUP BY order_date, category
