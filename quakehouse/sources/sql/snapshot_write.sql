-- uses: poll_results
SELECT feed_id, poll_date AS ingestion_date, polled_at AS ingestion_time, source_url,
       len(records) AS record_count,
       [record ->> 'DateTime' FOR record IN records] AS datetime_texts
FROM poll_results
WHERE records IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, poll_date
                           ORDER BY polled_at DESC, poll_id DESC) = 1
