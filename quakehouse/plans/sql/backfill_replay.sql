-- uses: archive_replay
SELECT * FROM archive_replay
UNION ALL
SELECT * FROM raw_earthquake ANTI JOIN archive_replay USING (event_id)
