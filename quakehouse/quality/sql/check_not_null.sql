SELECT DISTINCT delivery_id, record_pos, column_name, feed_id, ingestion_time
FROM feed_records UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (datetime_text, coordinates, magnitude_text, kedalaman))
WHERE text IS NULL
