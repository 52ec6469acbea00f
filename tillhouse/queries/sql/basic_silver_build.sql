SELECT * EXCLUDE (revenue) FROM basic_sales_with_returns WHERE quantity > 0
