-- uses: parsed_files, file_records, loadable_records
WITH listed AS (
    SELECT * FROM file_records WHERE accepted
    QUALIFY record_pos = max(record_pos) OVER (PARTITION BY source_file, event_id)
), rebuilt AS (
    SELECT * FROM loadable_records QUALIFY turn = max(turn) OVER (PARTITION BY event_id)
)
SELECT r.event_id, r.source_file,
       CASE WHEN f.ingestion_date IS NULL THEN 'no_snapshot'
            WHEN f.records IS NULL THEN 'unreadable'
            WHEN l.event_id IS NULL THEN 'not_listed'
            WHEN l.magnitude <> r.magnitude OR l.depth_km IS DISTINCT FROM r.depth_km THEN 'differs'
            ELSE 'confirmed' END AS finding,
       b.source_file AS rebuild_file,
       CASE WHEN b.event_id IS NULL THEN 'lost'
            WHEN b.magnitude <> r.magnitude OR b.depth_km IS DISTINCT FROM r.depth_km THEN 'changed'
            ELSE 'same' END AS on_rebuild
FROM raw_earthquake AS r
LEFT JOIN parsed_files AS f ON f.file_path = r.source_file
LEFT JOIN listed AS l ON l.source_file = r.source_file AND l.event_id = r.event_id
LEFT JOIN rebuilt AS b ON b.event_id = r.event_id
