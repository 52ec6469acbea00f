WITH valid AS (
    SELECT 'customers' AS parent, customer_id AS parent_key, snapshot_at
    FROM judged_customer_snapshots WHERE kept AND NOT refused
    UNION ALL
    SELECT 'products', product_id, snapshot_at
    FROM judged_product_snapshots WHERE kept AND NOT refused
)
SELECT parent, parent_key, sale_rows, min(snapshot_at) AS first_valid_at,
       (min(snapshot_at)::DATE - first_order_date)::INTEGER AS days_late
FROM missing_parent_keys
LEFT JOIN valid USING (parent, parent_key)
GROUP BY parent, parent_key, sale_rows, first_order_date
