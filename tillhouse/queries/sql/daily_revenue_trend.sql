WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
        AS order_date
    FROM daily_revenue
), filled AS (
    SELECT order_date, coalesce(revenue, 0) AS revenue
    FROM days LEFT JOIN daily_revenue USING (order_date)
)
SELECT *, sum(revenue) OVER (ORDER BY order_date) AS running_revenue,
       avg(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS mean_7d
FROM filled
