SELECT event_id, datetime AS event_datetime
FROM raw_earthquake
WHERE datetime > TIMESTAMPTZ '2025-06-29 04:00:00+00'
