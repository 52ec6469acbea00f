WITH files AS (
    SELECT 'customers' AS dataset, snapshot_at,
           list([customer_id, customer_name, email, state, signup_date, loyalty_tier]
                ORDER BY line_no) AS content
    FROM customer_snapshots GROUP BY snapshot_at
    UNION ALL
    SELECT 'products', snapshot_at,
           list([product_id, product_name, category, unit_price] ORDER BY line_no)
    FROM product_snapshots GROUP BY snapshot_at
)
SELECT dataset, make_timestamp(epoch_us(f.snapshot_at)) AS snapshot_at, len(content) AS line_count,
       content IS DISTINCT FROM lag(content) OVER (PARTITION BY dataset ORDER BY f.snapshot_at)
           AS changed
FROM files f
