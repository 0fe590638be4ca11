-- uses: archived_records
SELECT delivery_id, record_pos, feed_id, event_id, datetime, coordinates, magnitude, depth_km,
       wilayah, dirasakan, ingestion_time, ingestion_date, source_file
FROM archived_records
WHERE accepted
