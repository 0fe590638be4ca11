-- The fact rows of any table of staging rows, which is given as "source".
SELECT event_id, event_datetime,
       timezone('UTC', event_datetime)::DATE AS event_date,
       time_bucket(INTERVAL 1 HOUR, event_datetime, 'UTC') AS event_hour,
       coordinates, latitude, longitude, magnitude, magnitude_category,
       magnitude_category IN ('strong', 'major', 'great') AS is_high_magnitude,
       magnitude_category IN ('major', 'great') AS is_major_earthquake,
       depth_km, depth_category, wilayah, dirasakan, magnitude_valid, depth_valid,
       ingestion_time, ingestion_date, source_file
FROM source
