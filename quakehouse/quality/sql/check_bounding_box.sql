-- uses: staging_events
SELECT event_id, latitude, longitude
FROM staging_events
WHERE NOT (latitude BETWEEN -11 AND 6 AND longitude BETWEEN 95 AND 141)
