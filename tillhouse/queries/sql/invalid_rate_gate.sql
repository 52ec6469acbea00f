SELECT dataset, input_rows, invalid_rows,
       100 * invalid_rows / nullif(input_rows, 0) AS invalid_pct,
       10 * invalid_rows <= input_rows AS passed
FROM strict_silver_build
