-- Each file with its folder date, null for a stray, and its records, null unless it is readable.
WITH opened AS (
    SELECT file_path,
           try_cast(regexp_extract(file_path,
               '^ingestion_date=(\d{4}-\d\d-\d\d)/[^/]+/earthquakes\.json$', 1) AS DATE)
               AS ingestion_date,
           CASE WHEN json_valid(file_text) THEN file_text END AS body,
           CASE WHEN regexp_full_match(body ->> 'ingestion_time',
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(body ->> 'ingestion_time' AS TIMESTAMPTZ) END AS ingestion_time
    FROM snapshot_files
)
SELECT file_path, ingestion_date, ingestion_time,
       CASE WHEN json_type(body, '$.record_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'record_count' AS BIGINT) END AS record_count,
       CASE WHEN ingestion_date IS NOT NULL AND ingestion_time IS NOT NULL
                 AND json_type(body, '$.records') = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(body, '$.records[*]'))
            THEN json_extract(body, '$.records[*]') END AS records
FROM opened
