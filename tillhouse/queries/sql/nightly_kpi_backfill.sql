WITH customer_files AS (
    SELECT snapshot_at, bool_or(refused) AS refused, count(*) FILTER (NOT kept) AS rejected
    FROM judged_customer_snapshots GROUP BY snapshot_at
), product_files AS (
    SELECT snapshot_at, bool_or(refused) AS refused, count(*) FILTER (NOT kept) AS rejected
    FROM judged_product_snapshots GROUP BY snapshot_at
), nights AS (
    SELECT night, c.snapshot_at AS customers_at, p.snapshot_at AS products_at,
           c.refused IS true OR p.refused IS true
               OR EXISTS (SELECT 1 FROM typed_sales WHERE order_id IS NULL) AS failed,
           coalesce(c.rejected, 0) + coalesce(p.rejected, 0) AS rejected_parents
    FROM (SELECT snapshot_at AS night FROM customer_files
          UNION SELECT snapshot_at FROM product_files)
    ASOF LEFT JOIN customer_files c ON night >= c.snapshot_at
    ASOF LEFT JOIN product_files p ON night >= p.snapshot_at
), sales_by_night AS (
    SELECT *, unnest((SELECT list({night: night, customers_at: customers_at,
                                   products_at: products_at}) FROM nights), recursive := true)
    FROM dedup_keep_first
    WHERE order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
), facts AS (
    SELECT night, order_id, quantity::DECIMAL(38, 4) * s.unit_price AS revenue
    FROM sales_by_night s
    SEMI JOIN judged_customer_snapshots c
        ON c.kept AND c.snapshot_at = customers_at AND c.customer_id = s.customer_id
    SEMI JOIN judged_product_snapshots p
        ON p.kept AND p.snapshot_at = products_at AND p.product_id = s.product_id
)
SELECT night AS snapshot_at, if(failed, 'FAILED', 'SUCCESS') AS status,
       if(failed, NULL, round(coalesce(sum(revenue), 0), 2))::DECIMAL(38, 8) AS total_revenue,
       if(failed, NULL, count(order_id)) AS total_orders,
       rejected_parents + (SELECT count(*) FROM raw_sales) - total_orders AS rejected_rows
FROM nights
LEFT JOIN facts USING (night)
GROUP BY night, failed, rejected_parents
