SELECT file_id, file_path, sha256(file_text) AS sha256, strlen(file_text) AS size_bytes,
       lag(file_id) OVER sightings AS previous_file_id,
       file_text IS DISTINCT FROM lag(file_text) OVER sightings AS changed
FROM landing_files
WINDOW sightings AS (PARTITION BY dataset, file_path ORDER BY seen_at, file_id)
