SELECT dataset, column_name, delivered AS raw_value, count(*) AS line_count,
       min(line_no) AS first_line_no
FROM delivered_values
WHERE reads_as_null AND delivered IS NOT NULL
GROUP BY ALL
