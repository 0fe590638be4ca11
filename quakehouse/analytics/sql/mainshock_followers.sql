-- Each major earthquake (a) with every plausible event (b) of the day after it, at any distance.
-- uses: located_events
-- applies: pair_distances
SELECT a, b, b.micros - a.micros AS delay
FROM (SELECT * FROM located_events WHERE magnitude BETWEEN 7 AND 10) AS a
JOIN (SELECT * FROM located_events WHERE magnitude_valid) AS b
    ON b.micros > a.micros AND b.micros <= a.micros + 86400000000
