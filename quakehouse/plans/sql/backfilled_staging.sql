-- Staging after a second run that follows the merge of the archive into raw.
-- uses: raw_upsert
-- applies: staging_columns
WITH taken AS (
    SELECT * EXCLUDE (merge_action) FROM raw_upsert
    WHERE ingestion_time > (SELECT coalesce(max(ingestion_time), '-infinity') FROM raw_earthquake)
)
SELECT *, true AS refreshed FROM taken
UNION ALL
SELECT *, false FROM raw_earthquake ANTI JOIN taken USING (event_id)
