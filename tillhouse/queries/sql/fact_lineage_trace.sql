SELECT order_id, s.line_no AS sales_line_no, c.line_no AS customer_line_no,
       p.line_no AS product_line_no,
       (SELECT count(*) - 1 FROM typed_sales t WHERE t.order_id = s.order_id) AS dropped_copies
FROM strict_silver_sales s
JOIN strict_silver_customers c USING (customer_id)
JOIN strict_silver_products p USING (product_id)
