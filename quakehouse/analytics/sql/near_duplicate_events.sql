-- uses: simultaneous_events
SELECT a.event_id AS event_id_a, b.event_id AS event_id_b,
       abs(a.micros - b.micros) / 1e6 AS seconds_apart, km AS distance_km
FROM simultaneous_events
WHERE km <= 20
