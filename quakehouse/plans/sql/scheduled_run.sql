-- uses: live_ingest, scheduled_layers, scheduled_checks
WITH fact AS (
    SELECT count(*) AS fact_rows,
           max(event_datetime) AS latest_event_datetime,
           count_if(magnitude >= 7)::BIGINT AS major_earthquake_count,
           bool_or(magnitude >= 7 OR magnitude < 0 OR depth_km <= 0) AS warns,
           round((epoch_us(TIMESTAMPTZ '2025-07-01 03:00:00+00') - epoch_us(max(event_datetime)))
               / 36e6) AS lag_hundredths
    FROM scheduled_layers WHERE layer = 'fact'
)
SELECT (SELECT count(*) FROM live_ingest) AS raw_rows,
       (SELECT count(*) FROM scheduled_layers WHERE layer = 'staging') AS staging_rows,
       fact_rows, latest_event_datetime, major_earthquake_count,
       if(lag_hundredths > 1200, 'FAILED', if(lag_hundredths > 200, 'WARNING', 'OK'))
           AS freshness_status,
       if(freshness_status = 'OK' AND warns, 'WARNING', freshness_status) AS overall_status,
       (SELECT count(*) FROM scheduled_checks WHERE NOT passed) AS failed_checks,
       (SELECT sum(failures)::BIGINT FROM scheduled_checks) AS total_failures,
       overall_status <> 'FAILED' AS sla_passed
FROM fact
