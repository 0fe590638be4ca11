-- uses: feed_versions
WITH votes AS (
    SELECT * FROM feed_versions WHERE magnitude BETWEEN 0 AND 10
)
SELECT feed_id, count(*) AS shared_events,
       count(*) FILTER (magnitude > consensus) AS above_consensus,
       count(*) FILTER (magnitude < consensus) AS below_consensus,
       avg(abs(magnitude - consensus)) AS mean_abs_deviation,
       max(abs(magnitude - consensus)) AS max_abs_deviation
FROM votes
JOIN (SELECT event_id, list(magnitude ORDER BY magnitude)[(count(*) + 1) // 2] AS consensus
      FROM votes GROUP BY event_id HAVING count(*) > 1) USING (event_id)
GROUP BY feed_id
