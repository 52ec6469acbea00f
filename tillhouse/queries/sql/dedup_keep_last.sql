SELECT * FROM typed_sales QUALIFY line_no = max(line_no) OVER (PARTITION BY order_id)
