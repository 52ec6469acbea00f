SELECT s.*, concat_ws(',', if(c.line_no IS NULL, 'customer_id', NULL),
                      if(p.line_no IS NULL, 'product_id', NULL)) AS unknown_keys
FROM dedup_keep_last s
LEFT JOIN last_customers c ON s.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN last_products p ON s.product_id IS NOT DISTINCT FROM p.product_id
WHERE unknown_keys <> ''
