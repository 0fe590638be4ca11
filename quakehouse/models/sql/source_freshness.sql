SELECT max(ingestion_time) AS latest_ingestion_time,
       (epoch_us(TIMESTAMPTZ '2025-06-29 03:00:00+00') - epoch_us(latest_ingestion_time)) / 36e8
           AS age_hours,
       CASE WHEN age_hours <= 2 THEN 'pass' WHEN age_hours <= 12 THEN 'warn' ELSE 'error' END
           AS status
FROM raw_earthquake
