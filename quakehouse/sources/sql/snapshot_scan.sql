-- uses: file_records
SELECT source_file, record_pos, ingestion_date, ingestion_time, datetime_text, coordinates,
       magnitude_text, kedalaman, wilayah, dirasakan
FROM file_records
