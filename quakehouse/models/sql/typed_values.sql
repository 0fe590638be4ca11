-- The typed values of any table of record texts, which is given as "source".
SELECT *,
       CASE WHEN regexp_full_match(datetime_text,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(datetime_text AS TIMESTAMPTZ) END AS datetime,
       [CASE WHEN regexp_full_match(t, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
                  AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
        FOR t IN [magnitude_text, replace(kedalaman, ' km', ''),
                  split_part(coordinates, ',', 1), split_part(coordinates, ',', 2)]] AS numbers,
       numbers[1] AS magnitude,
       numbers[2] AS depth_km,
       numbers[3] AS latitude,
       numbers[4] AS longitude,
       datetime IS NOT NULL AND coordinates IS NOT NULL AND magnitude IS NOT NULL AS accepted,
       sha256(datetime_text || coordinates)[:16] AS event_id
FROM source
