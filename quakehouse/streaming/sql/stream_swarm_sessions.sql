-- uses: located_events
WITH spaced AS (
    SELECT *, floor(2 * latitude)::INT AS cell_lat, floor(2 * longitude)::INT AS cell_lon,
           micros - lag(micros) OVER (PARTITION BY cell_lat, cell_lon ORDER BY micros) AS pause
    FROM located_events
)
SELECT cell_lat, cell_lon, min(event_datetime) AS session_start, max(event_datetime) AS session_end,
       count(*) AS events, max(magnitude) AS max_magnitude
FROM (SELECT *, count(*) FILTER (pause > 72e8)
                    OVER (PARTITION BY cell_lat, cell_lon ORDER BY micros) AS session_no
      FROM spaced)
GROUP BY cell_lat, cell_lon, session_no
HAVING count(*) >= 3
