-- uses: normalize_records
SELECT feed_id, count(*) AS events,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_hours,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_hours,
       max(delay) AS max_hours,
       count(*) FILTER (delay > 2) AS over_2h,
       count(*) FILTER (delay > 12) AS over_12h,
       count(*) FILTER (delay < 0) AS negative
FROM (SELECT feed_id, min(epoch_us(ingestion_time) - epoch_us(datetime)) / 36e8 AS delay
      FROM normalize_records GROUP BY feed_id, event_id)
GROUP BY feed_id
