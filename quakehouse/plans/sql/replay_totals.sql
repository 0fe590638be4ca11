-- uses: backfill_dry_run, snapshot_manifest, loadable_records
SELECT request_id,
       count(DISTINCT file_path) AS snapshots_found,
       count(DISTINCT file_path) FILTER (state = 'loadable') AS snapshots_loadable,
       count(event_id) AS records_processed,
       count(DISTINCT event_id) AS distinct_events
FROM backfill_requests
LEFT JOIN backfill_dry_run USING (request_id)
LEFT JOIN snapshot_manifest USING (file_path)
LEFT JOIN loadable_records ON source_file = file_path
GROUP BY request_id
