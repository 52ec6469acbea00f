SELECT dataset, column_name, count(line_no) AS input_rows,
       count(line_no) - count(delivered) AS missing_rows,
       max(length(delivered))::INTEGER AS max_length, count(DISTINCT delivered) AS distinct_values
FROM dataset_columns
LEFT JOIN delivered_values USING (dataset, column_name)
GROUP BY dataset, column_name
