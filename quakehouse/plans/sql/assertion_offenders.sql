-- What the six SQL assertions find in events marked with their layer, which are given as "source".
WITH days AS (
    SELECT timezone('UTC', event_datetime)::DATE AS day, count(*) AS events
    FROM source WHERE layer = 'fact' GROUP BY day
), offenders (assertion, offender) AS (
    SELECT 'ingested_early', event_id FROM source
    WHERE layer = 'raw' AND event_datetime > ingestion_time
    UNION ALL
    SELECT 'shared_origin', event_id FROM source
    WHERE layer = 'staging' AND latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY event_datetime, latitude, longitude) > 1
    UNION ALL
    SELECT 'missing_from_fact', event_id FROM source
    GROUP BY event_id HAVING bool_or(layer = 'staging') AND NOT bool_or(layer = 'fact')
    UNION ALL
    SELECT 'daily_volume', day::VARCHAR FROM days QUALIFY events > 1.5 * avg(events) OVER ()
    UNION ALL
    SELECT 'summary_total', (count(*) FILTER (layer = 'fact'))::VARCHAR FROM source
    HAVING count(*) FILTER (layer = 'fact') <> count(*) FILTER (layer = 'raw')
)
SELECT assertion, coalesce(offenders.offender, '') AS offender,
       if(offenders.offender IS NULL, 'pass', 'fail') AS outcome
FROM (VALUES ('ingested_early'), ('shared_origin'), ('missing_from_fact'), ('daily_volume'),
             ('summary_total')) AS names(assertion)
LEFT JOIN offenders USING (assertion)
UNION ALL
SELECT 'no_stations', '', 'error'
