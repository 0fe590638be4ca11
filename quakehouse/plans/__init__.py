"""Jobs that write to the warehouse: ingestion, backfills, model runs and their orchestration."""
