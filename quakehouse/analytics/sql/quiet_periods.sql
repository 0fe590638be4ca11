-- uses: located_events
SELECT cell_lat, cell_lon, count(*) AS gaps,
       count(*) FILTER (gap_hours > 2) AS gaps_over_2h,
       count(*) FILTER (gap_hours > 12) AS gaps_over_12h,
       max(gap_hours) AS longest_gap_hours,
       first(event_datetime ORDER BY gap_hours DESC, event_datetime) AS longest_gap_start
FROM (SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon, event_datetime,
             (lead(micros) OVER (PARTITION BY cell_lat, cell_lon ORDER BY micros) - micros) / 36e8
                 AS gap_hours
      FROM located_events)
WHERE gap_hours > 0
GROUP BY ALL
