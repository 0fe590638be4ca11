-- uses: ordered_records
WITH versions AS (
    SELECT *, lead(ingestion_time, 1, 'infinity') OVER (PARTITION BY event_id ORDER BY turn)
                  AS replaced_at
    FROM ordered_records
)
SELECT run_id, run_time, count(event_id) AS total_records,
       sum((magnitude >= 7)::INT)::BIGINT AS major_earthquake_count,
       sum((magnitude NOT BETWEEN 0 AND 10)::INT)::BIGINT AS invalid_magnitude_count,
       if(total_records > 0, count(*) FILTER (depth_km <= 0), NULL) AS invalid_depth_count,
       max(datetime) AS latest_event_datetime,
       CASE WHEN epoch_us(run_time) - epoch_us(max(datetime)) >= 43218e6 THEN 'FAILED'
            WHEN epoch_us(run_time) - epoch_us(max(datetime)) >= 7218e6 THEN 'WARNING'
            ELSE 'OK' END AS freshness_status,
       if(freshness_status = 'OK'
              AND major_earthquake_count + invalid_magnitude_count + invalid_depth_count > 0,
          'WARNING', freshness_status) AS overall_status
FROM model_runs
LEFT JOIN versions ON ingestion_time <= run_time AND run_time < replaced_at
GROUP BY run_id, run_time
