-- The accepted records with the number of the run, of three, that takes them.
-- uses: ordered_records
SELECT *, 1 + (ingestion_time > TIMESTAMPTZ '2025-06-13 00:00:00+00')::INT
            + (ingestion_time > TIMESTAMPTZ '2025-06-22 00:00:00+00')::INT AS run
FROM ordered_records
