-- uses: normalize_records
SELECT *, max(event_datetime) OVER (PARTITION BY feed_id ORDER BY epoch_us(arrived_at)
              RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_mark
FROM (SELECT feed_id, event_id, datetime AS event_datetime, min(ingestion_time) AS arrived_at
      FROM normalize_records GROUP BY ALL)
QUALIFY event_datetime <= high_water_mark
