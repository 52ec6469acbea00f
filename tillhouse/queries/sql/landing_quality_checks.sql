WITH failures AS (
    SELECT 1 AS check_no FROM typed_customers
    WHERE customer_id IS NULL OR customer_name IS NULL OR email IS NULL
    UNION ALL
    SELECT 2 FROM typed_customers QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
    UNION ALL
    SELECT 3 FROM typed_products
    WHERE product_id IS NULL OR product_name IS NULL OR unit_price IS NULL
    UNION ALL
    SELECT 4 FROM typed_products QUALIFY count(*) OVER (PARTITION BY product_id) > 1
    UNION ALL
    SELECT 5 FROM typed_sales
    WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL
    UNION ALL
    SELECT 6 FROM typed_sales QUALIFY count(*) OVER (PARTITION BY order_id) > 1
    UNION ALL
    SELECT 7 FROM typed_sales WHERE quantity <= 0
    UNION ALL
    SELECT 8 FROM typed_sales s
    ANTI JOIN typed_customers c ON s.customer_id IS NOT DISTINCT FROM c.customer_id
    UNION ALL
    SELECT 9 FROM typed_sales s
    ANTI JOIN typed_products p ON s.product_id IS NOT DISTINCT FROM p.product_id
)
SELECT dataset, check_name, details, input_rows AS checked_rows, count(f.check_no) AS failed_rows,
       count(f.check_no) = 0 AS passed
FROM check_names
JOIN strict_silver_build USING (dataset)
LEFT JOIN failures f USING (check_no)
GROUP BY dataset, check_name, details, input_rows
