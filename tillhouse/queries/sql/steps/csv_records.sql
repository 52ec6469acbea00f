-- Every record of every file as a list of values. The header is record 0.
WITH lines AS (
    SELECT file_id, unnest(found) AS line, generate_subscripts(found, 1) AS place
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(file_text, '^\x{FEFF}', '') || chr(10),
            '(?:"(?:[^"]|"")*")?[^,\n]*(?:,(?:"(?:[^"]|"")*")?[^,\n]*)*\n') AS found
        FROM landing_files
    )
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place) - 1 AS record_no,
       [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(
            ',' || regexp_replace(line, '\r?\n$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM lines
WHERE NOT regexp_full_match(line, '[ \t]*\r?\n')
