WITH faulty AS (
    SELECT * FROM typed_faulty_sales QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)
), pairs AS (
    SELECT order_id, o.line_no AS old_line_no, n.line_no AS new_line_no,
           CASE WHEN o.line_no IS NULL THEN 'added' WHEN n.line_no IS NULL THEN 'removed'
                ELSE 'changed' END AS difference,
           concat_ws(',', if(o.order_date IS DISTINCT FROM n.order_date, 'order_date', NULL),
                     if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
                     if(o.product_id IS DISTINCT FROM n.product_id, 'product_id', NULL),
                     if(o.quantity IS DISTINCT FROM n.quantity, 'quantity', NULL),
                     if(o.unit_price IS DISTINCT FROM n.unit_price, 'unit_price', NULL))
               AS differing
    FROM faulty o
    FULL JOIN dedup_keep_first n USING (order_id)
)
SELECT order_id, difference, if(difference = 'changed', differing, NULL) AS changed_columns,
       old_line_no, new_line_no
FROM pairs
WHERE order_id IS NOT NULL AND (difference <> 'changed' OR differing <> '')
