-- uses: parsed_files, file_records
SELECT file_path,
       CASE WHEN ingestion_date IS NULL THEN 'stray'
            WHEN records IS NULL THEN 'unreadable'
            WHEN bad > 0 THEN 'refused'
            ELSE 'loadable' END AS state,
       ingestion_date,
       CASE WHEN records IS NOT NULL THEN record_count END AS declared_count,
       len(records) AS actual_count,
       CASE WHEN records IS NOT NULL THEN coalesce(bad, 0) END AS bad_records,
       CASE WHEN records IS NOT NULL
            THEN record_count IS NOT DISTINCT FROM len(records) END AS count_matches
FROM parsed_files
LEFT JOIN (SELECT source_file AS file_path, count(*) FILTER (NOT accepted) AS bad
           FROM file_records GROUP BY source_file) USING (file_path)
