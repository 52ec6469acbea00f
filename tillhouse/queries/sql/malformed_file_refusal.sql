-- Each cell is a field with the comma or line end after it. An open quote takes the rest of a file.
WITH cells AS (
    SELECT file_id, unnest(found) AS cell, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(file_text, '^\x{FEFF}', '') || chr(10),
            '"(?:[^"]|"")*$|(?:"(?:[^"]|"")*")?[^,\r\n]*[,\r\n]') AS found
        FROM landing_files
    )
), unquoted AS (
    SELECT *, count(*) FILTER (cell[-1] <> ',') OVER (
               PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS line,
           replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"')
               || regexp_replace(left(cell, -1), '^"(?:[^"]|"")*"', '') AS value
    FROM cells
), records AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
           list(value ORDER BY place) AS fields,
           bool_or(regexp_full_match(cell, '"(?:[^"]|"")*')) AS is_open
    FROM unquoted
    GROUP BY file_id, line
    HAVING NOT bool_and(regexp_full_match(cell, '[ \t]*[\r\n]'))
), required AS (
    SELECT dataset, list(column_name) AS names,
           CASE dataset WHEN 'customers' THEN 'customer_id' WHEN 'products' THEN 'product_id'
                ELSE 'order_id' END AS key_name
    FROM dataset_columns
    GROUP BY dataset
), judged AS (
    SELECT f.file_id, dataset, sha256(file_text) AS hash, r.record_no, r.is_open,
           len(r.fields) > len(h.fields) AS overlong,
           NOT list_has_all(coalesce(h.fields, []), names) AS lacks_columns,
           r.fields[list_position(h.fields, key_name)] AS key_cell
    FROM landing_files f
    JOIN required USING (dataset)
    LEFT JOIN records h ON h.file_id = f.file_id AND h.record_no = 0
    LEFT JOIN records r ON r.file_id = f.file_id
)
SELECT file_id, dataset,
       CASE WHEN bool_or(is_open) THEN 'unclosed_quote'
            WHEN bool_or(overlong) THEN 'surplus_fields'
            WHEN bool_or(lacks_columns) THEN 'missing_columns'
            WHEN count(@text(key_cell)) < count(*) THEN 'null_primary_key' END AS error,
       if(error = 'surplus_fields', min(record_no) FILTER (overlong), NULL) AS bad_record_no,
       if(error IS NULL, count(*) - 1, 0) AS bronze_rows,
       if(error IS NULL, NULL, hash) AS dead_letter_sha256
FROM judged
GROUP BY file_id, dataset, hash
