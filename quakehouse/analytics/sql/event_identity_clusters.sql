-- uses: near_duplicate_events
WITH RECURSIVE links AS (
    SELECT unnest([event_id_a, event_id_b]) AS event_id, unnest([event_id_b, event_id_a]) AS other
    FROM near_duplicate_events
), reached(event_id, source) AS (
    SELECT event_id, event_id FROM raw_earthquake
    UNION
    SELECT other, source FROM reached JOIN links USING (event_id)
)
SELECT event_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       row_number() OVER (PARTITION BY cluster_id ORDER BY ingestion_time DESC, event_id) = 1
           AS is_preferred
FROM raw_earthquake
JOIN (SELECT event_id, min(source) AS cluster_id FROM reached GROUP BY event_id) USING (event_id)
