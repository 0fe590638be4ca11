-- uses: ordered_records
WITH batch AS (
    SELECT * EXCLUDE (delivery_id, record_pos, feed_id, turn) FROM ordered_records
    QUALIFY turn = max(turn) OVER (PARTITION BY event_id)
)
SELECT *, if(event_id IN (SELECT event_id FROM raw_earthquake), 'replaced', 'inserted')
              AS merge_action
FROM batch
UNION ALL
SELECT *, 'kept' FROM raw_earthquake ANTI JOIN batch USING (event_id)
