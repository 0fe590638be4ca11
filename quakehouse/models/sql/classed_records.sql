-- The accepted records in load order, with the columns of staging.
-- uses: ordered_records
-- applies: staging_columns
SELECT * FROM ordered_records
