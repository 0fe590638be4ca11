-- uses: staging_events
SELECT column_name, offending_value, count(*) AS n_records
FROM (SELECT 'magnitude_category', magnitude_category FROM staging_events WHERE magnitude >= 7
      UNION ALL
      SELECT 'depth_category', depth_category FROM staging_events WHERE depth_category = 'deep'
      UNION ALL
      SELECT 'http_status', http_status::VARCHAR FROM feed_polls WHERE http_status <> 200
) AS offences(column_name, offending_value)
GROUP BY ALL
