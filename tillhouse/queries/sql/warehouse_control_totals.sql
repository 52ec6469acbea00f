SELECT 'dim_customer' AS table_name, count(*) AS row_count,
       count(DISTINCT customer_id) AS key_count, NULL::DECIMAL(38, 8) AS amount
FROM scd2_merge
UNION ALL
SELECT 'dim_product', count(*), count(DISTINCT product_id),
       coalesce(sum(unit_price), 0)::DECIMAL(38, 8)
FROM strict_silver_products
UNION ALL
SELECT 'fact_sales', count(*), count(DISTINCT order_id), coalesce(sum(revenue), 0)
FROM strict_gold_build
