WITH facts AS (
    SELECT 'strict' AS profile, * FROM strict_gold_build
    UNION ALL SELECT 'basic', * FROM basic_gold_build
)
SELECT profile, count(revenue) AS fact_rows, coalesce(sum(revenue), 0) AS fact_revenue,
       coalesce(sum(revenue) FILTER (order_date IS NOT NULL), 0) AS daily_mart_revenue,
       coalesce(sum(revenue) FILTER (order_date IS NULL), 0) AS undated_revenue,
       coalesce(sum(revenue) FILTER (category IS NOT NULL), 0) AS category_mart_revenue,
       coalesce(sum(revenue) FILTER (category IS NULL), 0) AS uncategorized_revenue
FROM (SELECT unnest(['strict', 'basic']) AS profile)
LEFT JOIN facts USING (profile)
GROUP BY profile
