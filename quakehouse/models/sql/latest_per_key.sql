-- uses: ordered_records
SELECT * EXCLUDE (delivery_id, record_pos, feed_id, turn)
FROM ordered_records
WHERE ingestion_time <= TIMESTAMPTZ '2025-06-24 00:00:00+00'
QUALIFY turn = max(turn) OVER (PARTITION BY event_id)
