WITH named AS (
    SELECT 'customers' AS dataset, customer_id AS record_id, order_date FROM dedup_keep_first
    UNION ALL
    SELECT 'products', product_id, order_date FROM dedup_keep_first
), delivered AS (
    SELECT dataset, record_id, bool_or(verdict = 'kept') AS kept FROM judged_lines GROUP BY ALL
)
SELECT dataset AS parent, record_id AS parent_key, if(kept IS NULL, 'absent', 'rejected') AS cause,
       count(*) AS sale_rows, min(order_date) AS first_order_date
FROM named
LEFT JOIN delivered USING (dataset, record_id)
WHERE record_id IS NOT NULL AND kept IS NOT true
GROUP BY ALL
