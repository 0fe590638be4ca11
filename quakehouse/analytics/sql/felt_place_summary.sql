-- uses: felt_reports, fact_events
SELECT place, count(*) AS felt_events, count(*) FILTER (intensity >= 5) AS strong_shaking_events,
       count(DISTINCT event_date) AS felt_days, max(event_datetime) AS last_felt_at,
       max(intensity) AS max_intensity,
       first(event_id ORDER BY intensity DESC, event_datetime DESC, event_id) AS worst_event_id,
       first(magnitude ORDER BY intensity DESC, event_datetime DESC, event_id)
           AS worst_event_magnitude
FROM felt_reports JOIN fact_events USING (event_id)
GROUP BY place
