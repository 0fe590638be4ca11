-- uses: poll_results
SELECT date_trunc('hour', polled_at) AS batch_hour, scope, count(*) AS polls,
       count(*) FILTER (outcome = 'failed') AS failed_polls,
       count(*) FILTER (outcome IN ('empty', 'loaded')) AS usable_polls,
       CASE WHEN failed_polls = polls THEN 'down'
            WHEN usable_polls = 0 THEN 'unusable'
            WHEN usable_polls < polls THEN 'partial'
            ELSE 'ok' END AS verdict,
       verdict IN ('partial', 'ok') AS passed
FROM (SELECT polled_at, outcome, unnest(['all', feed_id::VARCHAR]) AS scope FROM poll_results)
GROUP BY batch_hour, scope
