-- uses: loadable_records
SELECT * EXCLUDE (turn)
FROM loadable_records
WHERE ingestion_date BETWEEN '2025-06-10' AND '2025-06-24'
QUALIFY turn = max(turn) OVER (PARTITION BY event_id)
