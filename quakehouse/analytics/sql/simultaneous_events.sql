-- Each pair of located events at most ten seconds apart, at any distance.
-- uses: located_events
-- applies: pair_distances
SELECT a, b
FROM located_events AS a
JOIN located_events AS b ON b.micros BETWEEN a.micros - 10000000 AND a.micros + 10000000
WHERE least(a.event_id, b.event_id) <> b.event_id
