SELECT order_id, order_date, customer_id, product_id, quantity, s.unit_price,
       customer_name, state, product_name, category,
       quantity::DECIMAL(38, 4) * s.unit_price AS revenue
FROM basic_silver_build s
JOIN basic_dim_customer USING (customer_id)
JOIN basic_dim_product USING (product_id)
