-- uses: poll_results
SELECT poll_id, feed_id, polled_at, http_status, outcome
FROM poll_results
WHERE outcome IN ('failed', 'broken', 'refused')
