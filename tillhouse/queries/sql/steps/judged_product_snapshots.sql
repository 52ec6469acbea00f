SELECT *,
       bool_or(product_id IS NULL) OVER (PARTITION BY snapshot_at) AS refused,
       line_no = min(line_no) OVER (PARTITION BY snapshot_at, product_id)
           AND product_id IS NOT NULL AND coalesce(unit_price > 0, false) AS kept,
       snapshot_at = max(snapshot_at) OVER () AS is_latest
FROM (
    SELECT line_no, make_timestamp(epoch_us(snapshot_at)) AS snapshot_at,
           @text(product_id) AS product_id, @text(product_name) AS product_name,
           @text(category) AS category, @number(unit_price) AS unit_price
    FROM product_snapshots
)
