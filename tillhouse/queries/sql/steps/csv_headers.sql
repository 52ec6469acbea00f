SELECT f.file_id, dataset, file_path, make_timestamp(epoch_us(seen_at)) AS seen_at,
       coalesce(fields, []) AS header
FROM landing_files f
LEFT JOIN csv_records r ON r.file_id = f.file_id AND record_no = 0
