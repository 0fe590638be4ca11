-- uses: poll_records
SELECT poll_id, record_pos, field,
       CASE WHEN NOT json_exists(record, '$.' || field) THEN 'absent'
            WHEN field = 'Kedalaman' THEN NULL
            WHEN (record ->> field) IS NULL THEN 'null'
            WHEN field = 'DateTime' AND datetime IS NULL THEN 'malformed'
            WHEN field = 'Magnitude' AND magnitude IS NULL THEN 'malformed' END AS problem,
       record ->> field AS field_value
FROM (SELECT *, unnest(['DateTime', 'Coordinates', 'Magnitude', 'Kedalaman']) AS field
      FROM poll_records)
WHERE problem IS NOT NULL
