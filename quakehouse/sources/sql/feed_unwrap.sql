-- uses: poll_records
SELECT poll_id, record_pos, feed_id, polled_at, datetime_text, coordinates, magnitude_text,
       kedalaman, wilayah, dirasakan
FROM poll_records
