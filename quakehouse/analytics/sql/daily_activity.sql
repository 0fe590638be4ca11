-- uses: fact_events
SELECT event_date, count(event_id) AS events,
       count(*) FILTER (magnitude >= 6) AS high_magnitude_count,
       count(*) FILTER (magnitude >= 7) AS major_earthquake_count,
       max(magnitude) FILTER (magnitude_valid) AS max_valid_magnitude,
       sum(if(magnitude_valid, 10 ** (1.5 * magnitude + 4.8), 0)) AS energy_joules,
       (sum(count(event_id)) OVER (ORDER BY event_date ROWS 6 PRECEDING))::BIGINT AS events_7d,
       (sum(count(event_id)) OVER (ORDER BY event_date))::BIGINT AS events_to_date
FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
                 AS event_date
      FROM fact_events)
LEFT JOIN fact_events USING (event_date)
GROUP BY event_date
