-- uses: staging_events
-- applies: standing_results
SELECT *, unnest(['staging', 'fact']) AS layer, TIMESTAMPTZ '2025-06-29 03:00:00+00' AS clock
FROM staging_events
