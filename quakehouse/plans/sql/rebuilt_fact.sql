-- The fact table built at once from every archived event's latest record.
-- uses: ordered_records
-- applies: staging_columns, fact_columns
SELECT * FROM ordered_records QUALIFY turn = max(turn) OVER (PARTITION BY event_id)
