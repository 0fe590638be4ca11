-- Each record of each readable snapshot, as JSON and as typed values.
-- uses: parsed_files
-- applies: typed_values
SELECT file_path AS source_file, ingestion_date, ingestion_time, record_pos, record,
       record ->> 'DateTime' AS datetime_text,
       record ->> 'Coordinates' AS coordinates,
       record ->> 'Magnitude' AS magnitude_text,
       record ->> 'Kedalaman' AS kedalaman,
       if(json_exists(record, '$.Wilayah'), record ->> 'Wilayah', '') AS wilayah,
       if(json_exists(record, '$.Dirasakan'), record ->> 'Dirasakan', '') AS dirasakan
FROM (SELECT *, unnest(records) AS record, generate_subscripts(records, 1)::INT - 1 AS record_pos
      FROM parsed_files)
