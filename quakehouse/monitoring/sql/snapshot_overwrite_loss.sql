-- uses: poll_records, poll_results
WITH survivors AS (
    SELECT poll_id FROM poll_results WHERE records IS NOT NULL
    QUALIFY replayable AND row_number() OVER (
        PARTITION BY feed_id, poll_date ORDER BY polled_at DESC, poll_id DESC) = 1
)
SELECT event_id, datetime AS event_datetime, count(DISTINCT poll_id) AS polls,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       max(magnitude) AS max_magnitude
FROM poll_records
WHERE poll_id IN (SELECT poll_id FROM poll_results WHERE outcome = 'loaded')
  AND event_id NOT IN (SELECT event_id FROM poll_records JOIN survivors USING (poll_id))
GROUP BY ALL
