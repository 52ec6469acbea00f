SELECT unnest(['customers', 'products', 'sales']) AS dataset
