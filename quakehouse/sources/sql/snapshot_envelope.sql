SELECT delivery_id, feed_id, ingestion_time,
       timezone('UTC', ingestion_time)::DATE AS ingestion_date, source_url,
       count(*) AS record_count, list(magnitude_text ORDER BY record_pos) AS magnitude_texts
FROM (SELECT DISTINCT * FROM feed_records)
LEFT JOIN feed_sources USING (feed_id)
GROUP BY ALL
