-- Each file under both contract versions; the second forgives header case and padding.
WITH required AS (
    SELECT dataset, list(column_name ORDER BY column_name) AS names,
           CASE dataset WHEN 'customers' THEN 'customer_id' WHEN 'products' THEN 'product_id'
                ELSE 'order_id' END AS key_name
    FROM dataset_columns
    GROUP BY dataset
), versions AS (
    SELECT file_id, dataset, 1 AS version, header FROM csv_headers
    UNION ALL
    SELECT file_id, dataset, 2,
           [translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN header]
    FROM csv_headers
), keys AS (
    SELECT v.file_id, dataset, version, record_no, fields[list_position(header, key_name)] AS cell,
           nullif(array_to_string(
               [name FOR name IN names IF NOT list_contains(header, name)], ','), '') AS lacking
    FROM versions v
    JOIN required USING (dataset)
    LEFT JOIN csv_records r ON r.file_id = v.file_id AND record_no > 0
)
SELECT file_id, dataset, version, lacking AS missing_columns, count(record_no) AS record_count,
       CASE WHEN lacking IS NOT NULL THEN 'missing_columns'
            WHEN count(@text(cell)) < count(record_no) THEN 'null_primary_key' END AS error
FROM keys
GROUP BY file_id, dataset, version, lacking
