SELECT dataset, line_no, record_id, reasons,
       CASE WHEN line_no > min(line_no) OVER (PARTITION BY dataset, record_id) THEN 'duplicate'
            WHEN reasons <> '' THEN 'invalid' ELSE 'kept' END AS verdict
FROM (
    SELECT 'customers' AS dataset, line_no, customer_id AS record_id,
           concat_ws(',', if(customer_id IS NULL, 'customer_id', NULL),
                     if(email IS NULL, 'email', NULL),
                     if(signup_date IS NULL, 'signup_date', NULL)) AS reasons
    FROM typed_customers
    UNION ALL
    SELECT 'products', line_no, product_id,
           concat_ws(',', if(product_id IS NULL, 'product_id', NULL),
                     if(unit_price > 0, NULL, 'unit_price'))
    FROM typed_products
    UNION ALL
    SELECT 'sales', s.line_no, order_id,
           concat_ws(',', if(order_id IS NULL, 'order_id', NULL),
                     if(order_date IS NULL, 'order_date', NULL),
                     if(c.line_no IS NULL, 'customer_id', NULL),
                     if(p.line_no IS NULL, 'product_id', NULL),
                     if(quantity > 0, NULL, 'quantity'), if(s.unit_price > 0, NULL, 'unit_price'))
    FROM typed_sales s
    LEFT JOIN strict_silver_customers c USING (customer_id)
    LEFT JOIN strict_silver_products p USING (product_id)
)
