WITH pairs AS (
    SELECT customer_id,
           concat_ws(',',
                     if(o.customer_name IS DISTINCT FROM n.customer_name, 'customer_name', NULL),
                     if(o.email IS DISTINCT FROM n.email, 'email', NULL),
                     if(o.state IS DISTINCT FROM n.state, 'state', NULL)) AS differing,
           CASE WHEN o.line_no IS NULL THEN 'new' WHEN n.line_no IS NULL THEN 'absent'
                WHEN differing <> '' THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM old_versions o
    FULL JOIN strict_silver_customers n USING (customer_id)
)
SELECT customer_id, outcome, if(outcome = 'changed', differing, NULL) AS changed_columns FROM pairs
