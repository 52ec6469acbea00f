SELECT line_no, @text(product_id) AS product_id, @text(product_name) AS product_name,
       @text(category) AS category, @number(unit_price) AS unit_price
FROM raw_products
