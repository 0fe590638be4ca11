"""Model runs that refresh the staging, fact and summary layers from the raw table.

Each layer detects new data by comparing its input with its own stored rows, and commits
atomically, so a run interrupted between layers is completed by the next one. An incremental run
reads only the date partitions that contain new data, regardless of how much history is stored.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.status import (
    DEFAULT_FRESHNESS_THRESHOLDS,
    FreshnessThresholds,
)
from quakehouse.models.fact import fact_from_raw, to_fact
from quakehouse.models.history import reading
from quakehouse.models.raw import get_latest_events
from quakehouse.models.staging import to_staging
from quakehouse.models.summary import compute_subtotals, summarize_subtotals
from quakehouse.operators.reuse import materialize
from quakehouse.plans.warehouse import EVENT_KEY, Warehouse
from quakehouse.quality.own_checks import NO_CUSTOM_CHECKS, CustomChecks
from quakehouse.schemas import RAW_EVENTS
from quakehouse.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Options for a model run.

    By default the fact table only appends events newer than its event-time watermark, so it misses
    late-arriving events and revisions. With ``merge_late`` it upserts every newly ingested row and
    matches a rebuild. ``full_refresh`` rebuilds all layers from raw. A ``clock`` of ``None`` means
    the current time. ``check_from`` limits the post-run assertions to events on or after that date,
    and ``own_checks`` adds custom checks. With ``require_usable``, a batch with no usable polls
    fails the run before any model executes.
    """

    clock: datetime | None = None
    limits: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS
    time_zone: str = "UTC"
    full_refresh: bool = False
    merge_late: bool = False
    check_from: date | None = None
    own_checks: CustomChecks = NO_CUSTOM_CHECKS
    require_usable: bool = False


DEFAULT_OPTIONS = RunOptions()


def run_models(warehouse: Warehouse, options: RunOptions = DEFAULT_OPTIONS) -> None:
    """Update staging from raw, fact from staging, and the summary from fact."""
    warehouse.raw.create_if_missing(RAW_EVENTS)
    update_staging(warehouse, options)
    update_fact(warehouse, options)
    update_summary(warehouse, options)
    log.info("Models are up to date in %s", warehouse.root)


def update_staging(warehouse: Warehouse, options: RunOptions = DEFAULT_OPTIONS) -> None:
    """Upsert raw rows ingested after the staging watermark. Older rows need a full refresh."""
    raw, staging = warehouse.raw, warehouse.staging
    if options.full_refresh or staging.is_empty():
        staging.replace(to_staging(raw.read()), grouped=raw.is_grouped())
    else:
        new_df, days = raw.read_past_mark_of(staging, "ingestion_time")
        warehouse.merge_events(staging, to_staging(new_df), days)


def update_fact(warehouse: Warehouse, options: RunOptions = DEFAULT_OPTIONS) -> None:
    """Append to, upsert into or rebuild the fact table, depending on the options."""
    staging, fact = warehouse.staging, warehouse.fact
    if options.full_refresh or fact.is_empty():
        fact.replace(to_fact(staging.read(), options.time_zone), grouped=True)
    elif options.merge_late:
        new_df, days = staging.read_past_mark_of(fact, "ingestion_time")
        warehouse.merge_events(fact, to_fact(new_df, options.time_zone), days)
    else:
        new_df, _ = staging.read_past_mark_of(fact, "event_datetime")
        fact.append(to_fact(new_df, options.time_zone), grouped=True)


def update_summary(warehouse: Warehouse, options: RunOptions = DEFAULT_OPTIONS) -> None:
    """Overwrite the summary. Subtotals are stored per fact folder, so only new folders are read."""
    fact = warehouse.fact
    totals = warehouse.fact_totals
    last_processed_version = totals.last_batch() or 0
    recompute_all = options.full_refresh or last_processed_version > fact.version()
    added, removed = fact.changes_since(0 if recompute_all else last_processed_version)
    subtotals_df = compute_subtotals(fact.read_parts(added), "part")
    if len(added) < len(fact.parts()):
        subtotals_df = subtotals_df.unionByName(
            totals.read().where(~F.col("part").isin(removed))
        )
    totals.replace(subtotals_df.coalesce(1), grouped=True, batch_id=fact.version())
    summary_df = summarize_subtotals(
        totals.read().coalesce(1), [options.clock], options.limits
    )
    warehouse.summary.replace(summary_df, grouped=True)


def merge_behind_watermarks(
    warehouse: Warehouse, batch_df: DataFrame, options: RunOptions
) -> None:
    """Upsert raw rows at or before each merged layer's watermark, which its next run would skip."""
    layers = [(warehouse.staging, to_staging(batch_df))]
    if options.merge_late:
        layers.append(
            (warehouse.fact, to_fact(to_staging(batch_df), options.time_zone))
        )
    for table, df in layers:
        late_df = df.where(~table.is_past_mark("ingestion_time"))
        if not late_df.isEmpty():
            warehouse.merge_events(table, late_df)


def with_behind_raw(staging_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add a ``behind_raw`` flag for staging rows whose magnitude or depth differs from raw."""
    current_df = raw_df.select("event_id", reading().alias("_current"))
    is_stale = ~reading().eqNullSafe(F.col("_current"))
    return staging_df.join(current_df, "event_id", "left").select(
        *staging_df.columns, is_stale.alias("behind_raw")
    )


def merge_numbered_run(fact: Table, records_df: DataFrame, run_no: int) -> None:
    """Upsert one run's records directly into a fact table, regardless of event time.

    ``first_run`` and ``last_run`` record which runs delivered each event. The run number is
    committed with the rows as the batch ID, so reruns are idempotent.
    """
    merge_keys = [*EVENT_KEY, fact.day_column]
    batch_df = fact_from_raw(get_latest_events(records_df))
    if fact.exists():
        batch_df = materialize(batch_df)
        existing_df = fact.read_days(fact.days_of(batch_df)).select(
            *merge_keys, "first_run"
        )
        batch_df = batch_df.join(existing_df, merge_keys, "left").fillna(
            {"first_run": run_no}
        )
    else:
        batch_df = batch_df.withColumn("first_run", F.lit(run_no))
    fact.upsert(
        batch_df.withColumn("last_run", F.lit(run_no)), merge_keys, batch_id=run_no
    )
