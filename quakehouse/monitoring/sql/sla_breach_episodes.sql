-- The breached part of the time between each two deliveries, with touching parts joined.
-- uses: normalize_records
WITH parts AS (
    SELECT feed_id,
           greatest(ingestion_time, max(max(datetime)) OVER feed + INTERVAL 12 HOUR) AS since,
           lead(ingestion_time, 1, TIMESTAMPTZ '2025-07-01 00:00:00+00') OVER feed AS until
    FROM normalize_records
    WHERE ingestion_time < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY feed_id, ingestion_time
    WINDOW feed AS (PARTITION BY feed_id ORDER BY ingestion_time)
    QUALIFY since < until
), marked AS (
    SELECT *, since IS DISTINCT FROM lag(until) OVER (PARTITION BY feed_id ORDER BY since) AS opens
    FROM parts
)
SELECT feed_id, min(since) AS breach_start, max(until) AS breach_end,
       (epoch_us(breach_end) - epoch_us(breach_start)) / 36e8 AS duration_hours,
       breach_end = TIMESTAMPTZ '2025-07-01 00:00:00+00' AS ongoing
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed_id ORDER BY since) AS episode
      FROM marked)
GROUP BY feed_id, episode
