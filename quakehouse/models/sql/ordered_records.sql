-- The accepted records, numbered in load order.
-- uses: normalize_records
SELECT *, row_number() OVER (ORDER BY ingestion_time, delivery_id, record_pos) AS turn
FROM normalize_records
