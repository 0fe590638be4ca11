-- uses: located_events
WITH RECURSIVE dense AS (
    SELECT floor(8 * latitude)::INT AS cell_lat, floor(8 * longitude)::INT AS cell_lon,
           count(*) AS events
    FROM located_events GROUP BY ALL
    HAVING count(*) >= 3 AND count(*) >= (SELECT count(*) / 20000 FROM located_events)
), reached(cell_lat, cell_lon, source) AS (
    SELECT cell_lat, cell_lon, [cell_lat, cell_lon] FROM dense
    UNION
    SELECT d.cell_lat, d.cell_lon, source
    FROM reached AS r
    JOIN dense AS d ON d.cell_lat BETWEEN r.cell_lat - 1 AND r.cell_lat + 1
                   AND d.cell_lon BETWEEN r.cell_lon - 1 AND r.cell_lon + 1
    WHERE source < [d.cell_lat, d.cell_lon]
)
SELECT cell_lat, cell_lon, events, first_cell[1] AS zone_lat, first_cell[2] AS zone_lon,
       count(*) OVER (PARTITION BY first_cell) AS zone_cells,
       (sum(events) OVER (PARTITION BY first_cell))::BIGINT AS zone_events
FROM dense
JOIN (SELECT cell_lat, cell_lon, min(source) AS first_cell FROM reached GROUP BY ALL)
    USING (cell_lat, cell_lon)
