WITH openings AS (
    SELECT * FROM judged_customer_snapshots
    WHERE kept AND NOT refused
    QUALIFY [customer_name, email, state] IS DISTINCT FROM
        lag([customer_name, email, state]) OVER (PARTITION BY customer_id ORDER BY snapshot_at)
)
SELECT customer_id, customer_name, email, state, signup_date, snapshot_at AS effective_from,
       lead(snapshot_at) OVER (PARTITION BY customer_id ORDER BY snapshot_at) AS effective_to,
       effective_to IS NULL AS is_current
FROM openings
