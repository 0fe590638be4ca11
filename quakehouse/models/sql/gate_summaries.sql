-- The health summary at each of the gate's clocks.
-- uses: catalog_totals
-- applies: summary_columns
SELECT *, unnest(['2025-06-29 03:00:00+00', '2025-06-29 12:00:00+00', '2025-06-30 00:00:00+00'])
              ::TIMESTAMPTZ AS run_time
FROM catalog_totals
