SELECT *, quantity::DECIMAL(38, 4) * unit_price AS revenue
FROM dedup_keep_last
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM basic_dim_customer)
  AND product_id IN (SELECT product_id FROM basic_dim_product)
