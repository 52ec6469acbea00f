SELECT * EXCLUDE (line_no) FROM last_products
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND unit_price IS NOT NULL
