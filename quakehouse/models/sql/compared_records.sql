-- Each accepted record, compared with the one before it for the same event.
-- uses: ordered_records
SELECT *,
       row_number() OVER event = 1 AS is_first,
       magnitude IS DISTINCT FROM lag(magnitude) OVER event
           OR depth_km IS DISTINCT FROM lag(depth_km) OVER event AS starts_version
FROM ordered_records
WINDOW event AS (PARTITION BY event_id ORDER BY turn)
