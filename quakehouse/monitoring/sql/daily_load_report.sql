-- uses: archived_records, compared_records
SELECT feed_id, ingestion_date, count(DISTINCT delivery_id) AS deliveries, count(*) AS records,
       count(*) FILTER (NOT accepted) AS rejected,
       count(*) FILTER (is_first) AS first_seen,
       count(*) FILTER (starts_version AND NOT is_first) AS revised,
       count(*) FILTER (NOT starts_version) AS unchanged
FROM archived_records
LEFT JOIN (SELECT delivery_id, record_pos, is_first, starts_version FROM compared_records)
    USING (delivery_id, record_pos)
GROUP BY ALL
