WITH incoming AS (
    SELECT n.*, o.line_no AS old_line_no,
           o.line_no IS NULL OR (o.customer_name, o.email, o.state)
               IS DISTINCT FROM (n.customer_name, n.email, n.state) AS opens
    FROM judged_customer_snapshots n
    LEFT JOIN old_versions o USING (customer_id)
    WHERE is_latest AND kept
)
SELECT d.customer_id, d.customer_name, d.email, d.state, d.signup_date, effective_from,
       if(opens, snapshot_at, effective_to) AS effective_to,
       d.is_current AND opens IS NOT true AS is_current, NULL::VARCHAR AS loyalty_tier
FROM dimension_load d
LEFT JOIN incoming n ON d.is_current AND n.customer_id = d.customer_id
WHERE n.customer_id IS NULL OR d.line_no = old_line_no
UNION ALL
SELECT customer_id, customer_name, email, state, signup_date, snapshot_at, NULL, true, loyalty_tier
FROM incoming
WHERE opens
