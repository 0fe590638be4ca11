-- uses: located_events
WITH binned AS (
    SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
           floor(magnitude * 10 + 0.5) AS bin
    FROM located_events WHERE magnitude BETWEEN 0 AND 10
), limits AS (
    SELECT cell_lat, cell_lon, first(bin ORDER BY n DESC, bin) + 2 AS lowest
    FROM (SELECT cell_lat, cell_lon, bin, count(*) AS n FROM binned GROUP BY ALL) GROUP BY ALL
)
SELECT cell_lat, cell_lon, count(*) AS events, lowest / 10 AS completeness_magnitude,
       count(*) FILTER (bin >= lowest) AS complete_events,
       10 * log10(exp(1)) / (avg(bin) FILTER (bin >= lowest) - lowest + 0.5) AS b_value
FROM binned JOIN limits USING (cell_lat, cell_lon)
GROUP BY cell_lat, cell_lon, lowest
HAVING count(*) >= 50
