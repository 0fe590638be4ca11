-- uses: polled_events
SELECT * FROM polled_events
UNION ALL
SELECT * FROM raw_earthquake ANTI JOIN polled_events USING (event_id)
