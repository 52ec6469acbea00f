SELECT 'customers' AS dataset,
       unnest(['customer_id', 'customer_name', 'email', 'state', 'signup_date']) AS column_name
UNION ALL
SELECT 'products', unnest(['product_id', 'product_name', 'category', 'unit_price'])
UNION ALL
SELECT 'sales',
       unnest(['order_id', 'order_date', 'customer_id', 'product_id', 'quantity', 'unit_price'])
