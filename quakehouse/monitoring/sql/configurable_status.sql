-- uses: feed_versions
SELECT feed_id, coalesce(events, 0) AS total_records, major AS major_earthquake_count,
       invalid AS invalid_magnitude_count, micros / 36e8 AS lag_hours,
       CASE WHEN round(micros / 36e6) / 100 > coalesce(freshness_fail_hours, 12) THEN 'FAILED'
            WHEN round(micros / 36e6) / 100 > coalesce(freshness_warn_hours, 2) THEN 'WARNING'
            WHEN major + invalid > 0 THEN 'WARNING'
            ELSE 'OK' END AS overall_status
FROM feed_sources
LEFT JOIN (SELECT feed_id, count(*) AS events, count(*) FILTER (magnitude >= 7) AS major,
                  count(*) FILTER (magnitude NOT BETWEEN 0 AND 10) AS invalid,
                  epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00') - epoch_us(max(datetime)) AS micros
           FROM feed_versions GROUP BY feed_id) USING (feed_id)
