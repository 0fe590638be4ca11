-- uses: archived_records
SELECT delivery_id, record_pos, feed_id, ingestion_time, source_file, datetime_text, coordinates,
       magnitude_text, kedalaman, wilayah, dirasakan,
       concat_ws('; ',
           CASE WHEN datetime_text IS NULL THEN 'datetime_text is null'
                WHEN datetime IS NULL THEN 'datetime_text is malformed' END,
           CASE WHEN coordinates IS NULL THEN 'coordinates is null' END,
           CASE WHEN magnitude_text IS NULL THEN 'magnitude_text is null'
                WHEN magnitude IS NULL THEN 'magnitude_text is malformed' END) AS reasons
FROM archived_records
WHERE NOT accepted
