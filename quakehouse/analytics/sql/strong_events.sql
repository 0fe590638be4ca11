-- uses: staging_events
SELECT event_id, event_datetime, wilayah, magnitude, magnitude_category
FROM staging_events
WHERE magnitude >= 6
