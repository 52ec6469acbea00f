SELECT dataset, record_id, count(*) AS copies, count(DISTINCT content) AS variants,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       arg_min(content, line_no) <> arg_max(content, line_no) AS winners_differ
FROM (
    SELECT 'customers' AS dataset, line_no, customer_id AS record_id,
           json_array(customer_name, email, state, signup_date)::VARCHAR AS content
    FROM typed_customers
    UNION ALL
    SELECT 'products', line_no, product_id,
           json_array(product_name, category, unit_price::VARCHAR)::VARCHAR
    FROM typed_products
    UNION ALL
    SELECT 'sales', line_no, order_id,
           json_array(order_date, customer_id, product_id, quantity::VARCHAR,
                      unit_price::VARCHAR)::VARCHAR
    FROM typed_sales
)
WHERE record_id IS NOT NULL
GROUP BY dataset, record_id
HAVING count(*) > 1
