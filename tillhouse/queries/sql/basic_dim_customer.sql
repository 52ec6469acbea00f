SELECT * EXCLUDE (line_no) FROM last_customers
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND email IS NOT NULL
