"""Warehouse jobs run against a dataset. They write to a scratch warehouse, never to the dataset."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.functions.times import utc
from quakehouse.models.queries import REPORT_CLOCK
from quakehouse.models.raw import filter_by_ingestion_time, get_latest_events
from quakehouse.operators.reuse import materialize, create_scratch_folder
from quakehouse.plans import backfill, ingest, refresh, runs
from quakehouse.plans.catch_up import Backfill, catch_up
from quakehouse.plans.refresh import RunOptions
from quakehouse.plans.warehouse import Warehouse
from quakehouse.quality.own_checks import CustomChecks
from quakehouse.sources.archives import SnapshotArchive
from quakehouse.sources.dataset import RAW_TABLE, Dataset
from quakehouse.sources.snapshots import DateRange

REPLAY_DATES = DateRange(date(2025, 6, 10), date(2025, 6, 24))
RUN_CUTOFFS = (utc(2025, 6, 13), utc(2025, 6, 22))
SCHEDULE_CLOCK = utc(2025, 7, 1, 3)
CATCH_UP_TIMES = tuple(
    utc(2025, 6, 1) + timedelta(days=3 * run_no) for run_no in range(1, 11)
)

# Example user-defined assertions. The last one references a column missing from the fact table.
SQL_ASSERTIONS = {
    "ingested_early": "SELECT event_id FROM raw WHERE datetime > ingestion_time",
    "shared_origin": """
        SELECT event_id FROM staging
        LEFT SEMI JOIN (
            SELECT event_datetime, latitude, longitude FROM staging GROUP BY ALL HAVING count(*) > 1
        ) USING (event_datetime, latitude, longitude)
    """,
    "missing_from_fact": "SELECT event_id FROM staging LEFT ANTI JOIN fact USING (event_id)",
    "daily_volume": """
        WITH days AS (SELECT event_date, count(*) AS events FROM fact GROUP BY event_date)
        SELECT event_date FROM days
        WHERE 2 * events * (SELECT count(*) FROM days) > 3 * (SELECT sum(events) FROM days)
    """,
    "summary_total": """
        SELECT total_records FROM summary WHERE total_records <> (SELECT count(*) FROM raw)
    """,
    "no_stations": "SELECT event_id FROM fact WHERE station_count = 0",
}


def live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot, validate and load the landed polls, then return the raw table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse_with_raw(dataset)
    ingest.ingest_polls(
        warehouse, dataset.feed_polls(), create_scratch_folder(spark, "snapshots")
    )
    return warehouse.raw.read()


def raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the flat archive and return the raw table with each row's merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse_with_raw(dataset)
    batch_df = materialize(get_latest_events(dataset.feed_records()))
    warehouse.load_raw(batch_df)
    return ingest.with_merge_action(
        warehouse.raw.read(), dataset.raw_events(), batch_df
    )


def backfill_replay(
    spark: SparkSession, data_dir: str, dates: DateRange = REPLAY_DATES
) -> DataFrame:
    """Replay a date range of snapshots into the raw table and return the table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse_with_raw(dataset)
    backfill.replay(warehouse, dataset.snapshot_files(), dates)
    return warehouse.raw.read()


def archive_replay(
    spark: SparkSession, data_dir: str, dates: DateRange = REPLAY_DATES
) -> DataFrame:
    """Build the raw table by replaying a date range from only the compacted Parquet archive."""
    archive = SnapshotArchive(spark, create_scratch_folder(spark, "archive"))
    archive.compact(Dataset(spark, data_dir).snapshot_files())
    warehouse = _create_empty_warehouse(spark)
    backfill.replay_envelopes(warehouse, archive.envelopes(dates))
    return warehouse.raw.read()


def backfill_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the snapshots that each backfill request would replay, in replay order."""
    dataset = Dataset(spark, data_dir)
    return backfill.dry_run_requests(
        dataset.snapshot_files(), dataset.backfill_requests()
    )


def replay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshots, records and events in each backfill request."""
    dataset = Dataset(spark, data_dir)
    return backfill.compute_request_totals(
        dataset.snapshot_files(), dataset.backfill_requests()
    )


def replay_impact(
    spark: SparkSession, data_dir: str, dates: DateRange = REPLAY_DATES
) -> DataFrame:
    """Return the events that replaying a date range would insert, update or revert."""
    dataset = Dataset(spark, data_dir)
    return backfill.compute_replay_impact(
        dataset.snapshot_files(), dataset.raw_events(), dates
    )


def model_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of every layer from raw and return the stored fact table."""
    return _build_warehouse(Dataset(spark, data_dir)).fact.read()


def model_incremental_run(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> DataFrame:
    """Load and run the models at each cutoff and at the end; return the append-only fact table."""
    warehouse = _create_empty_warehouse(spark)
    for records_df, cutoff in _iter_incremental_loads(
        Dataset(spark, data_dir), cutoffs
    ):
        ingest.load_records(warehouse, records_df)
        refresh.run_models(warehouse, RunOptions(clock=cutoff))
    return warehouse.fact.read()


def staging_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update staging incrementally after a raw backfill, flagging refreshed and stale rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = _create_warehouse_with_raw(dataset)
    refresh.update_staging(warehouse)
    is_refreshed = warehouse.staging.is_past_mark("ingestion_time")
    ingest.load_records(warehouse, dataset.feed_records())
    refresh.update_staging(warehouse)
    staging_df = warehouse.staging.read().withColumn("refreshed", is_refreshed)
    return refresh.with_behind_raw(staging_df, warehouse.raw.read())


def fact_late_merge(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = RUN_CUTOFFS
) -> DataFrame:
    """Build a fact table by upserting each run, capturing late-arriving events and revisions."""
    fact = _create_empty_warehouse(spark).fact
    loads = _iter_incremental_loads(Dataset(spark, data_dir), cutoffs)
    for run_no, (records_df, _) in enumerate(loads, start=1):
        refresh.merge_numbered_run(fact, records_df, run_no)
    return fact.read()


def check_report(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Run the built-in assertions after a full refresh and return their results."""
    warehouse = _build_warehouse(Dataset(spark, data_dir), clock)
    runs.run_checks(warehouse, clock)
    return warehouse.check_results.read().drop("tested_from")


def check_queries(
    spark: SparkSession, data_dir: str, queries: Mapping[str, str] = SQL_ASSERTIONS
) -> DataFrame:
    """Return each SQL assertion's violations after a full refresh, or one row on pass or error."""
    warehouse = _build_warehouse(Dataset(spark, data_dir))
    runs.run_queries(warehouse, queries)
    violations_df = warehouse.query_offenders.read()
    df = warehouse.query_results.read().join(violations_df, "assertion", "left")
    return df.select(
        "assertion", F.coalesce("offender", F.lit("")).alias("offender"), "outcome"
    )


def scheduled_run(
    spark: SparkSession, data_dir: str, clock: datetime | None = SCHEDULE_CLOCK
) -> DataFrame:
    """Return the report of one scheduled run over the landed polls on an existing warehouse."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_warehouse(dataset)
    snapshot_dir = create_scratch_folder(spark, "snapshots")
    runs.run_scheduled_job(
        warehouse, dataset.feed_polls(), snapshot_dir, RunOptions(clock=clock)
    )
    return runs.build_run_report(warehouse)


def gated_run(
    spark: SparkSession, data_dir: str, clock: datetime | None = SCHEDULE_CLOCK
) -> DataFrame:
    """Run the scheduled job with custom rules and SQL assertions, and return all check outcomes."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_warehouse(dataset)
    snapshot_dir = create_scratch_folder(spark, "snapshots")
    options = RunOptions(
        clock=clock, own_checks=CustomChecks(dataset.check_rules(), SQL_ASSERTIONS)
    )
    verdict = runs.run_scheduled_job(
        warehouse, dataset.feed_polls(), snapshot_dir, options
    )
    outcomes_df = runs.read_check_outcomes(warehouse, options.own_checks)
    return outcomes_df.withColumn("run_passed", F.lit(verdict.passed))


def catchup_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = CATCH_UP_TIMES,
    dates: DateRange = REPLAY_DATES,
    backfill_after: int = 8,
) -> DataFrame:
    """Return the warehouse state after each archive catch-up run, with one backfill in between."""
    dataset = Dataset(spark, data_dir)
    backfill_spec = Backfill(dataset.snapshot_files(), dates, backfill_after)
    return catch_up(
        _create_empty_warehouse(spark), dataset.feed_records(), run_times, backfill_spec
    )


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Rebuild a warehouse from snapshots only and return its fact table."""
    warehouse = _create_empty_warehouse(spark)
    runs.rebuild(
        warehouse, Dataset(spark, data_dir).snapshot_files(), RunOptions(clock=clock)
    )
    return warehouse.fact.read()


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def _create_warehouse_with_raw(dataset: Dataset) -> Warehouse:
    warehouse = _create_empty_warehouse(dataset.spark)
    warehouse.adopt_raw(dataset.location(RAW_TABLE))
    return warehouse


def _build_warehouse(
    dataset: Dataset, clock: datetime | None = REPORT_CLOCK
) -> Warehouse:
    warehouse = _create_warehouse_with_raw(dataset)
    refresh.run_models(warehouse, RunOptions(clock=clock, full_refresh=True))
    return warehouse


def _iter_incremental_loads(
    dataset: Dataset, cutoffs: Sequence[datetime]
) -> Iterator[tuple[DataFrame, datetime | None]]:
    records_df = dataset.feed_records()
    for start, end in pairwise([None, *cutoffs, None]):
        yield filter_by_ingestion_time(records_df, start, end), end
