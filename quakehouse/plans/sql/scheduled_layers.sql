-- The rows of staging and of fact after the polls are ingested and the models run once.
-- uses: live_ingest
-- applies: staging_columns
WITH taken AS (
    SELECT * FROM live_ingest
    WHERE ingestion_time > (SELECT coalesce(max(ingestion_time), '-infinity') FROM raw_earthquake)
), staged AS (
    SELECT * FROM taken UNION ALL SELECT * FROM raw_earthquake ANTI JOIN taken USING (event_id)
)
SELECT *, 'staging' AS layer FROM staged
UNION ALL
SELECT *, 'fact' FROM raw_earthquake
UNION ALL
SELECT *, 'fact' FROM staged
WHERE datetime > (SELECT coalesce(max(datetime), '-infinity') FROM raw_earthquake)
