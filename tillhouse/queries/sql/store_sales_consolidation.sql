WITH typed AS (
    SELECT file_path, bronze_file_id, record_no, order_id, @date(order_date) AS order_date,
           customer_id, product_id, @number(quantity) AS quantity, @number(unit_price) AS unit_price
    FROM latest_bronze_snapshot
    QUALIFY record_no = min(record_no) OVER (PARTITION BY file_path, order_id)
)
SELECT s.*, customer_name, state, product_name, category,
       quantity::DECIMAL(38, 4) * s.unit_price AS revenue
FROM typed s
JOIN strict_silver_customers USING (customer_id)
JOIN strict_silver_products USING (product_id)
WHERE order_date IS NOT NULL AND quantity > 0 AND s.unit_price > 0
