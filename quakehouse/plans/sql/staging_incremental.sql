-- uses: backfilled_staging, raw_upsert
SELECT s.* EXCLUDE (refreshed), refreshed,
       s.magnitude <> r.magnitude OR s.depth_km IS DISTINCT FROM r.depth_km AS behind_raw
FROM backfilled_staging AS s
JOIN raw_upsert AS r ON r.event_id = s.event_id
