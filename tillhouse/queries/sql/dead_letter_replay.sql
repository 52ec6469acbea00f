SELECT file_id, f.dataset, f.error AS first_error, r.error AS replay_error,
       if(r.error IS NULL, 'SUCCESS', 'FAILED') AS status,
       if(r.error IS NULL, r.record_count, 0) AS loaded_rows
FROM file_contract_check f
JOIN file_verdicts r USING (file_id)
WHERE NOT passed AND version = 2
