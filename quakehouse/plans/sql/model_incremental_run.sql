-- uses: records_by_run
-- applies: staging_columns, fact_columns
SELECT *
FROM records_by_run AS r
WHERE datetime > (SELECT coalesce(max(datetime), '-infinity') FROM records_by_run WHERE run < r.run)
QUALIFY turn = max(turn) OVER (PARTITION BY event_id)
