SELECT order_date, count(*) AS fact_rows, sum(revenue) AS revenue
FROM strict_gold_build
GROUP BY order_date
