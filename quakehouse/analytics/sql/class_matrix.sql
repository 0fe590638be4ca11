-- uses: fact_events
SELECT coalesce(month, 'all') AS event_month,
       coalesce(magnitude_category, 'all') AS magnitude_category,
       coalesce(depth_category, 'all') AS depth_category,
       count(*) AS events, avg(magnitude) AS avg_magnitude, avg(depth_km) AS avg_depth_km,
       count(*) - count(depth_km) AS unknown_depths
FROM (SELECT *, strftime(event_date, '%Y-%m') AS month FROM fact_events)
GROUP BY CUBE (month, magnitude_category, depth_category)
HAVING count(*) > 0
