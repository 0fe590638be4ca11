-- uses: archived_records
SELECT column_name, regexp_replace(text, '[0-9]+', '9', 'g') AS shape, count(*) AS records,
       count(DISTINCT feed_id) AS feeds, min(text) AS example
FROM archived_records
UNPIVOT (text FOR column_name IN (datetime_text, coordinates, magnitude_text, kedalaman))
WHERE CASE column_name WHEN 'datetime_text' THEN datetime IS NULL
                       WHEN 'coordinates' THEN latitude IS NULL OR longitude IS NULL
                       WHEN 'magnitude_text' THEN magnitude IS NULL
                       ELSE depth_km IS NULL END
GROUP BY ALL
