-- uses: located_events
SELECT k AS cells_per_degree, floor(latitude * k)::INT AS cell_lat,
       floor(longitude * k)::INT AS cell_lon, count(*) AS events,
       count(*) FILTER (magnitude >= 6) AS high_magnitude_count,
       count(*) FILTER (depth_km < 70) AS shallow_count,
       max(magnitude) AS max_magnitude, max(event_datetime) AS latest_event_datetime
FROM (SELECT *, unnest([1, 4, 16]) AS k FROM located_events)
GROUP BY ALL
