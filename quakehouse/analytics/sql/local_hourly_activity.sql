-- uses: fact_events
SELECT *, events / sum(events) OVER (PARTITION BY local_date) AS share_of_day
FROM (SELECT event_hour,
             (timezone('UTC', event_hour) + INTERVAL 7 HOUR)::DATE AS local_date,
             hour(timezone('UTC', event_hour) + INTERVAL 7 HOUR)::INT AS local_hour,
             count(*) AS events, count(*) FILTER (magnitude >= 6) AS high_magnitude_count
      FROM fact_events GROUP BY event_hour)
