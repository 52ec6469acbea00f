WITH placed AS (
    SELECT * FROM dimension_load
    WHERE customer_id IS NOT NULL AND effective_from IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id, effective_from)
), openings AS (
    SELECT * EXCLUDE (effective_to, is_current) FROM placed
    QUALIFY [customer_name, email, state] IS DISTINCT FROM
        lag([customer_name, email, state]) OVER (PARTITION BY customer_id ORDER BY effective_from)
)
SELECT *,
       lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from) AS effective_to,
       effective_to IS NULL AS is_current
FROM openings
