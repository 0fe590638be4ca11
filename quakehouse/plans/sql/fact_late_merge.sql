-- uses: rebuilt_fact, records_by_run
SELECT *
FROM rebuilt_fact
JOIN (SELECT event_id, min(run) AS first_run, max(run) AS last_run
      FROM records_by_run GROUP BY event_id) USING (event_id)
