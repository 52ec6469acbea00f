WITH cells AS (
    SELECT file_id, record_no,
           [fields[list_position(header, name)] FOR name IN [
               'order_id', 'order_date', 'customer_id', 'product_id', 'quantity', 'unit_price',
               'customer_name', 'email', 'state', 'signup_date', 'product_name', 'category'
           ]] AS delivered,
           [@text(cell) FOR cell IN delivered] AS v
    FROM csv_records
    JOIN csv_headers USING (file_id)
    WHERE record_no > 0
)
SELECT file_id, record_no, v[1] AS order_id, v[2] AS order_date, v[3] AS customer_id,
       v[4] AS product_id, v[5] AS quantity, v[6] AS unit_price, v[7] AS customer_name,
       v[8] AS email, v[9] AS state, v[10] AS signup_date, v[11] AS product_name, v[12] AS category
FROM cells
