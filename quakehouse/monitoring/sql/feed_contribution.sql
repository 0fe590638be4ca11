-- uses: ordered_records
SELECT feed_id, count(*) AS events, count(*) FILTER (is_first) AS first_events,
       count(*) FILTER (feeds = 1) AS sole_events
FROM (SELECT feed_id, count(*) OVER same_event AS feeds,
             min(turn) = min(min(turn)) OVER same_event AS is_first
      FROM ordered_records GROUP BY feed_id, event_id
      WINDOW same_event AS (PARTITION BY event_id))
GROUP BY feed_id
