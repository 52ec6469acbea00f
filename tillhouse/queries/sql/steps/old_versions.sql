SELECT * FROM dimension_load
WHERE is_current AND customer_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)
