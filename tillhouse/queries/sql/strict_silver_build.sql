SELECT dataset, count(verdict) AS input_rows,
       count(*) FILTER (verdict = 'duplicate') AS duplicate_rows,
       count(*) FILTER (verdict = 'invalid') AS invalid_rows,
       count(*) FILTER (verdict = 'kept') AS output_rows,
       count(*) FILTER (verdict <> 'kept') AS rejected_rows
FROM datasets
LEFT JOIN judged_lines USING (dataset)
GROUP BY dataset
