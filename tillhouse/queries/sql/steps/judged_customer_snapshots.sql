SELECT *,
       bool_or(customer_id IS NULL) OVER (PARTITION BY snapshot_at) AS refused,
       line_no = min(line_no) OVER (PARTITION BY snapshot_at, customer_id)
           AND customer_id IS NOT NULL AND email IS NOT NULL AND signup_date IS NOT NULL AS kept,
       snapshot_at = max(snapshot_at) OVER () AS is_latest
FROM (
    SELECT line_no, make_timestamp(epoch_us(snapshot_at)) AS snapshot_at,
           @text(customer_id) AS customer_id, @text(customer_name) AS customer_name,
           @text(email) AS email, @text(state) AS state, @date(signup_date) AS signup_date,
           @text(loyalty_tier) AS loyalty_tier
    FROM customer_snapshots
)
