SELECT category, sum(revenue) AS revenue
FROM basic_gold_build
WHERE category IS NOT NULL
GROUP BY category
