-- uses: archived_records
SELECT feed_id, window_start, count(*) AS records, count(*) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (accepted AND magnitude NOT BETWEEN 0 AND 10) AS invalid_magnitude_count,
       count(*) FILTER (accepted AND depth_km <= 0) AS invalid_depth_count,
       if(invalid_magnitude_count + invalid_depth_count > 0, 'WARNING', 'OK') AS quality_status
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, ingestion_time, 'UTC') - to_hours(unnest([0, 6]))
                    AS window_start
      FROM archived_records)
GROUP BY feed_id, window_start
