-- uses: ordered_records
SELECT event_id, datetime AS event_datetime, arg_max(magnitude, turn) AS magnitude,
       arg_max_null(depth_km, turn) AS depth_km, arg_max(feed_id, turn) AS feed_id,
       arg_min(magnitude, turn) AS first_magnitude, min(ingestion_time) AS first_seen,
       max(ingestion_time) AS last_seen, count(*) AS records
FROM ordered_records
GROUP BY ALL
