SELECT * FROM dedup_keep_first
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
  AND customer_id IN (SELECT customer_id FROM strict_silver_customers)
  AND product_id IN (SELECT product_id FROM strict_silver_products)
