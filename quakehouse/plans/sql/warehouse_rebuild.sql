-- uses: loadable_records
-- applies: staging_columns, fact_columns
SELECT * FROM loadable_records QUALIFY turn = max(turn) OVER (PARTITION BY event_id)
