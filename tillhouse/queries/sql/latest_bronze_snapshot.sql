WITH latest AS (
    SELECT file_id, h.file_path, seen_at
    FROM landing_zone_ingest
    JOIN csv_headers h USING (file_id)
    WHERE dataset = 'sales' AND status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY h.file_path ORDER BY seen_at DESC, file_id DESC) = 1
)
SELECT file_path, record_no, order_id, order_date, customer_id, product_id, quantity, unit_price,
       file_id AS bronze_file_id, seen_at AS ingested_at
FROM latest
JOIN landing_csv_scan USING (file_id)
