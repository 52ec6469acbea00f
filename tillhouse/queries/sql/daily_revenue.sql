SELECT order_date, sum(revenue) AS revenue FROM strict_gold_build GROUP BY order_date
