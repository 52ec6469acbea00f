SELECT order_id, order_date, customer_id, product_id, quantity, s.unit_price,
       customer_name, state, product_name, category,
       quantity::DECIMAL(38, 4) * s.unit_price AS revenue
FROM typed_sales s
JOIN strict_quarantine q ON q.line_no = s.line_no AND dataset = 'sales' AND reject_kind = 'invalid'
JOIN judged_customer_snapshots c USING (customer_id)
JOIN judged_product_snapshots p USING (product_id)
WHERE c.is_latest AND c.kept AND p.is_latest AND p.kept
  AND order_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND s.unit_price > 0
