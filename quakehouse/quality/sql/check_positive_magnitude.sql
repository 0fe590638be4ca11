SELECT event_id, magnitude FROM raw_earthquake WHERE magnitude <= 0
