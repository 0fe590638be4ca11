-- Each distinct row of the flat archive, with its number of copies and its typed values.
-- applies: typed_values
SELECT *, timezone('UTC', ingestion_time)::DATE AS ingestion_date, count(*) AS copies
FROM feed_records
GROUP BY ALL
