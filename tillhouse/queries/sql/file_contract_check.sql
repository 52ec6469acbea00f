SELECT file_id, dataset, error IS NULL AS passed, error, missing_columns, record_count
FROM file_verdicts
WHERE version = 1
