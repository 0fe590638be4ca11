-- uses: located_events
SELECT *, log10(exp(1)) / (mean_magnitude - 3.45) AS b_value, b_value / sqrt(events) AS b_error,
       log10(events) + 3.5 * b_value AS a_value
FROM (SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
             count(*) AS events, avg(magnitude) AS mean_magnitude
      FROM located_events WHERE magnitude BETWEEN 3.5 AND 10 GROUP BY ALL)
WHERE events >= 10
