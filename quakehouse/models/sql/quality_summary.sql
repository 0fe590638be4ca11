-- uses: catalog_totals
-- applies: summary_columns
SELECT *, TIMESTAMPTZ '2025-06-29 03:00:00+00' AS run_time FROM catalog_totals
