WITH present AS (
    SELECT file_id, unnest(header) AS column_name FROM csv_headers JOIN datasets USING (dataset)
), required AS (
    SELECT file_id, column_name FROM csv_headers JOIN dataset_columns USING (dataset)
), drifts AS (
    SELECT *, 'missing' AS drift FROM (FROM required EXCEPT FROM present)
    UNION ALL
    SELECT *, 'extra' FROM (FROM present EXCEPT FROM required) WHERE column_name <> ''
)
SELECT dataset, column_name, drift, count(*) AS files, count(DISTINCT file_path) AS paths,
       min(seen_at) AS first_seen_at, max(seen_at) AS last_seen_at
FROM drifts
JOIN csv_headers USING (file_id)
GROUP BY dataset, column_name, drift
