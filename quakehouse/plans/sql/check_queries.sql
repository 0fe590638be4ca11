-- uses: staging_events
-- applies: assertion_offenders
SELECT *, unnest(['raw', 'staging', 'fact']) AS layer FROM staging_events
