-- uses: located_events
WITH days AS (
    SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, event_date,
           count(*) AS events, max(magnitude) AS max_magnitude
    FROM located_events GROUP BY ALL
)
SELECT d.cell_lat, d.cell_lon, d.event_date, d.events,
       coalesce(sum(b.events), 0)::BIGINT AS baseline_events, d.max_magnitude
FROM days AS d
LEFT JOIN days AS b ON b.cell_lat = d.cell_lat AND b.cell_lon = d.cell_lon
                   AND d.event_date - b.event_date BETWEEN 1 AND 28
WHERE d.events >= 5 AND d.event_date >= (SELECT min(event_date) + 28 FROM days)
GROUP BY ALL
HAVING 28 * d.events > 3 * baseline_events
