-- applies: staging_columns
SELECT * FROM raw_earthquake
