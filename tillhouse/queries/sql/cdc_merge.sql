WITH last_changes AS (
    SELECT * FROM typed_changes
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT order_id, order_date, customer_id, product_id, quantity, unit_price,
       change_id AS last_change_id
FROM last_changes
WHERE change_type <> 'D'
UNION ALL
SELECT * EXCLUDE (line_no), NULL
FROM dedup_keep_first
ANTI JOIN last_changes USING (order_id)
WHERE order_id IS NOT NULL
