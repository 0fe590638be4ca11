-- applies: staging_columns, fact_columns
SELECT * FROM raw_earthquake
