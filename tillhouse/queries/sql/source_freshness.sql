SELECT dataset, h.file_path,
       arg_max(bronze_file_id, (seen_at, file_id)) FILTER (status <> 'FAILED') AS bronze_file_id,
       arg_max(c.sha256, (seen_at, file_id)) FILTER (status <> 'FAILED') AS sha256,
       max(seen_at) FILTER (status <> 'FAILED') AS last_good_at, max(seen_at) AS last_seen_at,
       (max(last_seen_at) OVER ()::DATE - last_good_at::DATE)::INTEGER AS days_behind
FROM landing_zone_ingest
JOIN csv_headers h USING (file_id)
JOIN changed_files c USING (file_id)
GROUP BY dataset, h.file_path
