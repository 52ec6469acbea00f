SELECT order_id, order_date, customer_id, product_id, quantity, s.unit_price,
       customer_name, state, product_name, category,
       quantity::DECIMAL(38, 4) * s.unit_price AS revenue
FROM strict_silver_sales s
JOIN strict_silver_customers USING (customer_id)
JOIN strict_silver_products USING (product_id)
