-- uses: poll_results
SELECT feed_id, poll_date, count(*) AS polls,
       count(*) FILTER (outcome = 'failed') AS failed_polls,
       count(*) FILTER (outcome = 'broken') AS broken_polls,
       count(*) FILTER (outcome = 'empty') AS empty_polls,
       count(*) FILTER (outcome = 'refused') AS refused_polls,
       count(*) FILTER (outcome = 'loaded') AS loaded_polls,
       sum(if(outcome = 'loaded', len(records), 0))::BIGINT AS loaded_records
FROM poll_results
GROUP BY ALL
