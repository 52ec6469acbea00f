SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY sum(revenue) DESC, customer_id)::INTEGER
           AS place,
       customer_id, customer_name, count(*) AS orders, sum(revenue) AS revenue
FROM strict_gold_build
GROUP BY state, customer_id, customer_name
QUALIFY place <= 10
