SELECT * FROM (VALUES
    (1, 'customers', 'not_null', 'columns=[''customer_id'', ''customer_name'', ''email'']'),
    (2, 'customers', 'unique', 'columns=[''customer_id'']'),
    (3, 'products', 'not_null', 'columns=[''product_id'', ''product_name'', ''unit_price'']'),
    (4, 'products', 'unique', 'columns=[''product_id'']'),
    (5, 'sales', 'not_null',
        'columns=[''order_id'', ''customer_id'', ''product_id'', ''quantity'']'),
    (6, 'sales', 'unique', 'columns=[''order_id'']'),
    (7, 'sales', 'positive', 'column=quantity'),
    (8, 'sales', 'referential_integrity', 'customer_id->customer_id'),
    (9, 'sales', 'referential_integrity', 'product_id->product_id')
) AS checks (check_no, dataset, check_name, details)
