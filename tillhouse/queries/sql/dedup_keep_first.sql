SELECT * FROM typed_sales QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id)
