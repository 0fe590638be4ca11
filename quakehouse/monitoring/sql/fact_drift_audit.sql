-- uses: ordered_records
WITH seen AS (
    SELECT * FROM ordered_records
    ASOF JOIN (SELECT DISTINCT run_time FROM model_runs) ON ingestion_time <= run_time
), entered AS (
    SELECT *, datetime > (SELECT coalesce(max(datetime), '-infinity') FROM seen
                          WHERE run_time < this.run_time) AS admitted
    FROM (SELECT DISTINCT ON (event_id) * FROM seen ORDER BY run_time, turn DESC) AS this
), rebuilt AS (
    SELECT DISTINCT ON (event_id) * FROM seen ORDER BY turn DESC
)
SELECT event_id, if(admitted, 'stale', 'missing') AS drift, entered.datetime AS event_datetime,
       entered.run_time AS first_run_time, if(admitted, entered.magnitude, NULL) AS fact_magnitude,
       rebuilt.magnitude AS rebuilt_magnitude
FROM entered JOIN rebuilt USING (event_id)
WHERE NOT admitted OR entered.magnitude <> rebuilt.magnitude
   OR entered.depth_km IS DISTINCT FROM rebuilt.depth_km
