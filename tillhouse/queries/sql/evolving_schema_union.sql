SELECT delivery, line_no, @text(order_id) AS order_id, @text(order_date) AS order_date,
       @text(customer_id) AS customer_id, @text(product_id) AS product_id,
       @text(quantity) AS quantity, @text(unit_price) AS unit_price,
       @text(sales_channel) AS sales_channel
FROM (
    SELECT 'main' AS delivery, * FROM raw_sales
    UNION ALL BY NAME
    SELECT 'faulty' AS delivery, * FROM raw_sales_faulty
)
