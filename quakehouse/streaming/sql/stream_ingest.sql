-- uses: polled_events
-- applies: staging_columns
SELECT * FROM polled_events
