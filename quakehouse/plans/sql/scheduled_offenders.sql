-- What the SQL assertions find after the scheduled run.
-- uses: live_ingest, scheduled_layers
-- applies: assertion_offenders
SELECT * FROM scheduled_layers
UNION ALL BY NAME
SELECT event_id, datetime AS event_datetime, ingestion_time, 'raw' AS layer FROM live_ingest
