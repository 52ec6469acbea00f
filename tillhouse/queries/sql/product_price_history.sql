WITH openings AS (
    SELECT * FROM judged_product_snapshots
    WHERE kept AND NOT refused
    WINDOW in_time AS (PARTITION BY product_id ORDER BY snapshot_at)
    QUALIFY category IS DISTINCT FROM lag(category) OVER in_time
         OR unit_price IS DISTINCT FROM lag(unit_price) OVER in_time
)
SELECT product_id, product_name, category, unit_price, snapshot_at AS effective_from,
       lead(snapshot_at) OVER (PARTITION BY product_id ORDER BY snapshot_at) AS effective_to,
       effective_to IS NULL AS is_current
FROM openings
