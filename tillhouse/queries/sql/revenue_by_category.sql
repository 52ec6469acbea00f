SELECT category, sum(revenue) AS revenue
FROM strict_gold_build
WHERE category IS NOT NULL
GROUP BY category
