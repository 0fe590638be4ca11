-- Each distinct poll with its outcome.
-- uses: judged_polls, poll_records
SELECT judged_polls.*,
       timezone('UTC', polled_at)::DATE AS poll_date,
       coalesce(all_accepted, records IS NOT NULL) AS replayable,
       CASE WHEN coalesce(http_status >= 400, true) THEN 'failed'
            WHEN records IS NULL THEN 'broken'
            WHEN len(records) = 0 THEN 'empty'
            WHEN all_accepted AND all_with_depth THEN 'loaded'
            ELSE 'refused' END AS outcome
FROM judged_polls
LEFT JOIN (SELECT poll_id, bool_and(accepted) AS all_accepted,
                  bool_and(json_exists(record, '$.Kedalaman')) AS all_with_depth
           FROM poll_records GROUP BY poll_id) USING (poll_id)
