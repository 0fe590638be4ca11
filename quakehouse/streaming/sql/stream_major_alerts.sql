-- uses: compared_records
SELECT event_id, ingestion_time AS alerted_at, feed_id, datetime AS event_datetime, magnitude,
       wilayah, NOT is_first AS is_upgrade
FROM compared_records
WHERE magnitude >= 7
QUALIFY turn = min(turn) OVER (PARTITION BY event_id)
