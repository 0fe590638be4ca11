-- uses: archive_replay
SELECT new.event_id,
       CASE WHEN old.event_id IS NULL THEN 'inserted'
            WHEN new.ingestion_time < old.ingestion_time THEN 'reverted'
            ELSE 'updated' END AS effect,
       old.magnitude AS stored_magnitude, old.depth_km AS stored_depth_km,
       new.magnitude AS replayed_magnitude, new.depth_km AS replayed_depth_km, new.source_file
FROM archive_replay AS new
LEFT JOIN raw_earthquake AS old ON old.event_id = new.event_id
WHERE new.magnitude IS DISTINCT FROM old.magnitude OR new.depth_km IS DISTINCT FROM old.depth_km
