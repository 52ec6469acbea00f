WITH opened AS (
    SELECT n.* FROM scd2_initial_load n
    ANTI JOIN basic_dim_customer o ON o.customer_id = n.customer_id
        AND (o.customer_name, o.email, o.state)
            IS NOT DISTINCT FROM (n.customer_name, n.email, n.state)
)
SELECT o.*, (SELECT instant FROM delivery_time) AS effective_from,
       n.effective_from AS effective_to, n.effective_from IS NULL AS is_current
FROM basic_dim_customer o
LEFT JOIN opened n USING (customer_id)
UNION ALL
SELECT * FROM opened
