-- Each feed's last accepted record of each event.
-- uses: ordered_records
SELECT * FROM ordered_records QUALIFY turn = max(turn) OVER (PARTITION BY feed_id, event_id)
