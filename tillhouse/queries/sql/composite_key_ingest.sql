WITH keys AS (
    SELECT 'order_lines' AS dataset, order_id AS first_part, product_id AS second_part
    FROM typed_sales
    UNION ALL
    SELECT 'customer_snapshots', epoch_us(snapshot_at)::VARCHAR, @text(customer_id)
    FROM customer_snapshots
    UNION ALL
    SELECT 'product_snapshots', epoch_us(snapshot_at)::VARCHAR, @text(product_id)
    FROM product_snapshots
), per_key AS (
    SELECT dataset, first_part IS NULL OR second_part IS NULL AS missing, count(*) AS copies
    FROM keys
    GROUP BY dataset, first_part, second_part
)
SELECT dataset, if(bool_or(missing), 'FAILED', 'SUCCESS') AS status,
       coalesce(sum(copies), 0)::BIGINT AS input_rows,
       coalesce(sum(copies) FILTER (missing), 0)::BIGINT AS missing_key_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
       if(bool_or(missing), 0, count(copies)) AS output_rows
FROM (VALUES ('order_lines'), ('customer_snapshots'), ('product_snapshots')) named(dataset)
LEFT JOIN per_key USING (dataset)
GROUP BY dataset
