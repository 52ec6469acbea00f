SELECT order_date, count(*) AS sale_rows, count(*) FILTER (quantity < 0) AS return_rows,
       coalesce(sum(revenue) FILTER (quantity < 0), 0) AS returned_revenue,
       sum(revenue) AS net_revenue
FROM basic_sales_with_returns
WHERE order_date IS NOT NULL
GROUP BY order_date
