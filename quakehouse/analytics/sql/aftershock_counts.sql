-- uses: located_events, mainshock_followers
SELECT event_id, event_datetime, magnitude, count(delay) AS aftershocks,
       count(*) FILTER (delay <= 36e8) AS first_hour_aftershocks,
       max(b.magnitude) AS largest_aftershock, min(b.event_datetime) AS first_aftershock_at
FROM located_events
LEFT JOIN mainshock_followers ON a.event_id = event_id AND km <= 50 AND b.magnitude < a.magnitude
WHERE magnitude BETWEEN 7 AND 10
GROUP BY ALL
