-- uses: poll_records
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, count(DISTINCT feed_id) AS feeds,
       min(polled_at) AS first_seen, max(polled_at) AS last_seen,
       field IN ('DateTime', 'Coordinates', 'Magnitude', 'Kedalaman', 'Wilayah', 'Dirasakan')
           AS is_known
FROM (SELECT feed_id, polled_at, unnest(json_keys(record)) AS field,
             unnest(json_type(record, '$.*')) AS kind
      FROM poll_records)
GROUP BY ALL
