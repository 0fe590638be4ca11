-- uses: strong_events
SELECT (row_number() OVER (ORDER BY event_datetime DESC, event_id))::INT AS recency_rank, *
FROM strong_events
QUALIFY recency_rank <= 10
