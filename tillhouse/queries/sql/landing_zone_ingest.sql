-- Steps through each source's files one at a time, carrying its checkpoint along.
WITH RECURSIVE turns AS (
    SELECT file_id, f.dataset, file_path, sha256(file_text) AS digest, passed, record_count,
           row_number() OVER (PARTITION BY f.dataset, file_path ORDER BY seen_at, file_id) AS turn
    FROM landing_files f
    JOIN file_contract_check USING (file_id)
), walk (dataset, file_path, turn, status, loaded_digest, loaded_id) AS (
    SELECT DISTINCT dataset, file_path, 0::BIGINT, NULL::VARCHAR, '', NULL::BIGINT FROM turns
    UNION ALL
    SELECT t.dataset, t.file_path, t.turn,
           CASE WHEN digest = loaded_digest THEN 'SKIPPED' WHEN passed THEN 'SUCCESS'
                ELSE 'FAILED' END,
           if(passed, digest, loaded_digest),
           if(passed AND digest <> loaded_digest, file_id, loaded_id)
    FROM walk w
    JOIN turns t ON t.dataset = w.dataset AND t.file_path = w.file_path AND t.turn = w.turn + 1
)
SELECT file_id, file_path, status, record_count AS input_rows,
       if(status = 'FAILED', 0, record_count) AS output_rows,
       if(status = 'FAILED', record_count, 0) AS rejected_rows,
       if(status = 'FAILED', NULL, loaded_id) AS bronze_file_id
FROM walk
JOIN turns USING (dataset, file_path, turn)
