SELECT * FROM typed_customers
QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
    AND customer_id IS NOT NULL AND email IS NOT NULL AND signup_date IS NOT NULL
