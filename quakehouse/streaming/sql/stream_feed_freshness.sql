-- uses: judged_polls
WITH heard AS (
    SELECT feed_id, last_good_at,
           count(*) FILTER (polled_at > coalesce(last_good_at, '-infinity')) AS bad
    FROM (SELECT *, max(polled_at) FILTER (records IS NOT NULL) OVER (PARTITION BY feed_id)
                        AS last_good_at
          FROM judged_polls)
    GROUP BY ALL
)
SELECT feed_id, source_url IS NOT NULL AS registered, last_good_at,
       coalesce(bad, 0) AS bad_polls_since,
       CASE WHEN last_good_at >= TIMESTAMPTZ '2025-06-30 23:15:00+00' THEN 'pass'
            WHEN last_good_at >= TIMESTAMPTZ '2025-06-30 13:15:00+00' THEN 'warn'
            ELSE 'error' END AS status
FROM feed_sources FULL JOIN heard USING (feed_id)
