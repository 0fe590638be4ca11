-- The health summary of catalog totals beside a run_time, which are given as "source".
WITH graded AS (
    SELECT *, ['OK', 'WARNING', 'FAILED'] AS names,
           round((epoch_us(run_time) - epoch_us(newest_event)) / 36e6) / 100 AS lag_hours,
           1 + ((lag_hours > 2) IS TRUE)::INT + ((lag_hours > 12) IS TRUE)::INT AS freshness,
           if(major > 0, 2, 1) AS anomaly,
           if(bad_magnitudes + bad_depths > 0, 2, 1) AS quality
    FROM source
)
SELECT run_time, total_records, event_days AS distinct_days_covered,
       coalesce(round(decimals[1], 1)::DOUBLE, magnitudes[1]) AS min_magnitude,
       coalesce(round(decimals[2], 1)::DOUBLE, magnitudes[2]) AS max_magnitude,
       coalesce(round(decimals[3], 2)::DOUBLE, magnitudes[3]) AS avg_magnitude,
       high AS high_magnitude_count, major AS major_earthquake_count,
       newest_event AS latest_event_datetime, lag_hours AS freshness_lag_hours,
       bad_magnitudes AS invalid_magnitude_count, bad_depths AS invalid_depth_count,
       unplaced AS unparseable_coord_count, newest_ingestion AS latest_ingestion_time,
       ingestion_days AS distinct_ingestion_dates,
       names[freshness] AS freshness_status, names[anomaly] AS anomaly_status,
       names[quality] AS quality_status,
       names[greatest(freshness, anomaly, quality)] AS overall_status
FROM graded
