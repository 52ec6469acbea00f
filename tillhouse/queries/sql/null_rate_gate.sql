SELECT dataset, column_name, count(line_no) AS input_rows,
       count(*) FILTER (reads_as_null) AS null_rows,
       100 * null_rows / nullif(input_rows, 0) AS null_pct, 20 * null_rows <= input_rows AS passed
FROM dataset_columns
LEFT JOIN delivered_values USING (dataset, column_name)
GROUP BY dataset, column_name
