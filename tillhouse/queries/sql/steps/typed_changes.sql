SELECT change_id, change_type, changed_at,
       @text(order_id) AS order_id, @date(order_date) AS order_date,
       @text(customer_id) AS customer_id, @text(product_id) AS product_id,
       @number(quantity) AS quantity, @number(unit_price) AS unit_price
FROM order_changes
