-- uses: parsed_files
SELECT request_id, file_path, ingestion_date,
       row_number() OVER (PARTITION BY request_id ORDER BY file_path) AS replay_order
FROM backfill_requests
JOIN parsed_files ON ingestion_date BETWEEN coalesce(date_from, DATE '-infinity')
                                        AND coalesce(date_to, DATE 'infinity')
