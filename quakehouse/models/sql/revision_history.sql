-- uses: compared_records
SELECT event_id, version_no, any_value(magnitude) AS magnitude, any_value(depth_km) AS depth_km,
       arg_min(feed_id, turn) AS feed_id,
       min(ingestion_time) AS valid_from,
       lead(min(ingestion_time)) OVER (PARTITION BY event_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current,
       count(*) AS records
FROM (SELECT *, count(*) FILTER (starts_version) OVER (PARTITION BY event_id ORDER BY turn)
                    AS version_no
      FROM compared_records)
GROUP BY event_id, version_no
