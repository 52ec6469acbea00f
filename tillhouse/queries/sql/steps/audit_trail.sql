SELECT batch_id, job_name, dataset, stage, status, input_rows, output_rows, rejected_rows,
       make_timestamp(epoch_us(r.started_at)) AS started_at,
       make_timestamp(epoch_us(r.completed_at)) AS completed_at,
       epoch_us(r.completed_at) - epoch_us(r.started_at) AS micros,
       TRY_CAST(regexp_extract(members -> 'invalid_rows', '^-?[0-9]+$') AS BIGINT) AS invalid_rows,
       TRY_CAST(regexp_extract(members -> 'duplicate_rows', '^-?[0-9]+$') AS BIGINT)
           AS duplicate_rows,
       members ->> 'output_path' AS output_path,
       members ->> 'reused_bronze_path' AS reused_bronze_path,
       members ->> 'quarantine_path' AS quarantine_path,
       array_to_string(TRY_CAST(members -> 'errors' AS VARCHAR[]), ';') AS errors
FROM (
    SELECT DISTINCT *, if(json_valid(details), details, NULL) AS members FROM audit_records
) r
