-- uses: staging_events
SELECT event_id,
       first_value(event_id) OVER (origin ORDER BY ingestion_time DESC, event_id)
           AS canonical_event_id,
       count(*) OVER origin AS group_size
FROM staging_events
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
WINDOW origin AS (PARTITION BY event_datetime, latitude, longitude)
QUALIFY group_size > 1
