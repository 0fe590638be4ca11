-- The last record of each event in the polls that load, as a raw row.
-- uses: poll_records, poll_results
SELECT event_id, datetime, coordinates, magnitude, depth_km, wilayah, dirasakan,
       polled_at AS ingestion_time, poll_date AS ingestion_date,
       format('ingestion_date={}/feed_id={}/earthquakes.json', poll_date, feed_id) AS source_file
FROM poll_records
JOIN (SELECT poll_id, poll_date FROM poll_results WHERE outcome = 'loaded') USING (poll_id)
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY polled_at DESC, poll_id DESC, record_pos DESC) = 1
