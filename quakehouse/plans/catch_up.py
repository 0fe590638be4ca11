"""Process archived records in incremental runs, with an optional backfill between two runs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.models.raw import filter_by_ingestion_time
from quakehouse.plans.backfill import replay_envelopes
from quakehouse.plans.ingest import load_records
from quakehouse.plans.refresh import (
    DEFAULT_OPTIONS,
    RunOptions,
    run_models,
    with_behind_raw,
)
from quakehouse.plans.warehouse import Warehouse
from quakehouse.sources.snapshots import DateRange, parse_envelopes
from quakehouse.sources.table import Table


@dataclass(frozen=True)
class Backfill:
    """Snapshot ``files`` within ``dates`` to replay into the raw table after run ``after_run``."""

    files: DataFrame
    dates: DateRange
    after_run: int


def catch_up(
    warehouse: Warehouse,
    records_df: DataFrame,
    run_times: Sequence[datetime],
    backfill: Backfill | None = None,
    options: RunOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """For each run time, load the records up to that time and run the models. Return the run log.

    The last run loads all remaining records. To resume after an interruption, rerun with the same
    arguments: runs in ``run_log`` are skipped, and batch IDs make raw loads and the replay idempotent.
    """
    if backfill and not 0 <= backfill.after_run < len(run_times):
        raise ValueError("The backfill must come before one of the runs.")
    intervals = pairwise([None, *run_times[:-1], None])
    for run_no, (run_time, interval) in enumerate(zip(run_times, intervals), start=1):
        if run_no <= (warehouse.run_log.last_batch() or 0):
            continue
        if backfill and run_no == backfill.after_run + 1:
            envelopes_df = parse_envelopes(backfill.files, backfill.dates)
            replay_envelopes(warehouse, envelopes_df, batch_id=2 * run_no - 1)
        load_records(
            warehouse,
            filter_by_ingestion_time(records_df, *interval),
            batch_id=2 * run_no,
        )
        run_models(warehouse, replace(options, clock=run_time))
        warehouse.run_log.append(
            _summarize_layers(warehouse, run_no), run_no, grouped=True
        )
    return warehouse.run_log.read().drop("staging_mark")


def _summarize_layers(warehouse: Warehouse, run_no: int) -> DataFrame:
    """Return one row of layer metrics. Staging rows past the logged watermark count as refreshed."""
    raw = warehouse.raw
    staging = warehouse.staging
    fact = warehouse.fact
    run_log = warehouse.run_log
    watermark = (
        run_log.read().agg(F.max("staging_mark")).first()[0]
        if run_log.exists()
        else None
    )
    ingestion_micros = F.unix_micros("ingestion_time")
    is_staging = F.col("staged")
    is_stale = F.col("behind_raw")

    def select_readings(layer: Table) -> DataFrame:
        columns = "event_id", "magnitude", "depth_km"
        return layer.read().select(*columns, F.lit(layer is staging).alias("staged"))

    def bigint_literal(name: str, value: int | None) -> Column:
        return F.lit(value).cast("bigint").alias(name)

    refresh_stats_df = staging.read().agg(
        (
            F.count("*")
            if watermark is None
            else F.count_if(ingestion_micros > watermark)
        ).alias("refreshed_rows"),
        F.max(ingestion_micros).alias("staging_mark"),
    )
    stale_counts_df = with_behind_raw(
        select_readings(staging).union(select_readings(fact)), raw.read()
    ).agg(
        F.count_if(is_staging & is_stale).alias("stale_staging_rows"),
        F.count_if(~is_staging & is_stale).alias("stale_fact_rows"),
    )
    row_counts = {
        "raw_rows": raw.count(),
        "staging_rows": staging.count(),
        "fact_rows": fact.count(),
    }
    metrics = (
        row_counts
        | refresh_stats_df.first().asDict()
        | stale_counts_df.first().asDict()
    )
    return warehouse.summary.read().select(
        F.lit(run_no).alias("run_no"),
        "run_time",
        *[bigint_literal(*metric) for metric in metrics.items()],
        "latest_event_datetime",
        "freshness_status",
    )
