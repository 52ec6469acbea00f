SELECT * FROM typed_customers QUALIFY line_no = max(line_no) OVER (PARTITION BY customer_id)
