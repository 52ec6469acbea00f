SELECT customer_id, customer_name, email, state, signup_date, effective_from,
       if(d.is_current AND outcome = 'changed', (SELECT instant FROM delivery_time), effective_to)
           AS effective_to,
       d.is_current AND outcome IS DISTINCT FROM 'changed' AS is_current
FROM dimension_load d
LEFT JOIN scd2_classify USING (customer_id)
WHERE NOT d.is_current OR customer_id IS NULL OR outcome = 'absent'
   OR line_no IN (SELECT line_no FROM old_versions)
UNION ALL
SELECT n.* FROM scd2_initial_load n
JOIN scd2_classify USING (customer_id)
WHERE outcome IN ('new', 'changed')
