-- The records of the snapshots whose records are all accepted, numbered in replay order.
-- uses: file_records
SELECT event_id, datetime, coordinates, magnitude, depth_km, wilayah, dirasakan, ingestion_time,
       ingestion_date, source_file, row_number() OVER (ORDER BY source_file, record_pos) AS turn
FROM file_records
QUALIFY bool_and(accepted) OVER (PARTITION BY source_file)
