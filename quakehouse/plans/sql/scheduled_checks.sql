-- The standing assertions after the scheduled run.
-- uses: scheduled_layers
-- applies: standing_results
SELECT *, TIMESTAMPTZ '2025-07-01 03:00:00+00' AS clock FROM scheduled_layers
