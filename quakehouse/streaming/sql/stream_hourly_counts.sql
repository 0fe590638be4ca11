-- uses: rebuilt_fact
SELECT event_hour, magnitude_category, count(*) AS events, max(magnitude) AS max_magnitude
FROM rebuilt_fact
GROUP BY ALL
