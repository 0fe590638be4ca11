-- The fact rows that have a position on the globe.
-- uses: fact_events
SELECT *, epoch_us(event_datetime) AS micros
FROM fact_events
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
