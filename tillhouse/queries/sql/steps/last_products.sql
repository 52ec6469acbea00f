SELECT * FROM typed_products QUALIFY line_no = max(line_no) OVER (PARTITION BY product_id)
