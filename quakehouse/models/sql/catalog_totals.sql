-- The measures of the health summary that do not depend on the clock.
-- uses: fact_events
SELECT count(*) AS total_records,
       count(DISTINCT event_date) AS event_days,
       count(DISTINCT ingestion_date) AS ingestion_days,
       [min(magnitude), max(magnitude), avg(magnitude)] AS magnitudes,
       try_cast(magnitudes::VARCHAR[] AS DECIMAL(38, 20)[]) AS decimals,
       count_if(is_high_magnitude)::BIGINT AS high,
       count_if(is_major_earthquake)::BIGINT AS major,
       count_if(NOT magnitude_valid)::BIGINT AS bad_magnitudes,
       count_if(depth_valid IS FALSE)::BIGINT AS bad_depths,
       count_if(latitude + longitude IS NULL)::BIGINT AS unplaced,
       max(event_datetime) AS newest_event,
       max(ingestion_time) AS newest_ingestion
FROM fact_events
