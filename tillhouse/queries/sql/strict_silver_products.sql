SELECT * FROM typed_products
QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
    AND product_id IS NOT NULL AND unit_price > 0
