-- uses: classed_records
SELECT first_category, latest_category, count(*) AS events,
       count(*) FILTER (revised) AS revised_events
FROM (SELECT arg_min(magnitude_category, turn) AS first_category,
             arg_max(magnitude_category, turn) AS latest_category,
             arg_min(magnitude, turn) <> arg_max(magnitude, turn) AS revised
      FROM classed_records GROUP BY event_id)
GROUP BY ALL
