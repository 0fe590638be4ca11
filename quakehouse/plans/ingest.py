"""Ingest new data into the raw table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.models.raw import (
    LOAD_ORDER,
    get_latest_events,
    get_latest_validated_events,
    rejected,
)
from quakehouse.operators.reuse import materialize, scratch_scope
from quakehouse.plans.warehouse import Warehouse
from quakehouse.session import session_settings
from quakehouse.sources import polls, snapshots

log = logging.getLogger(__name__)

# Polls are highly repetitive, so their size on disk is a poor estimate of memory use. Cap the
# number of parsed polls per file and read each file in its own task.
_PARSED_WRITE_SETTINGS = {
    "spark.sql.files.maxRecordsPerFile": "20000",
    "spark.sql.parquet.compression.codec": "zstd",
}
_FILE_PER_TASK_SETTINGS = {"spark.sql.files.openCostInBytes": "1g"}


@dataclass(frozen=True)
class IngestReport:
    """Metrics for one live ingestion run. ``polls`` counts the polls by outcome."""

    polls: dict[str, int]
    snapshots_written: int
    raw_rows: int

    @property
    def passed(self) -> bool:
        """Whether at least one poll was usable, even if it contained no events."""
        return any(self.polls[outcome] for outcome in polls.USABLE_OUTCOMES)


def ingest_polls(
    warehouse: Warehouse,
    responses_df: DataFrame,
    snapshot_folder: str,
    after_load: Callable[[DataFrame], None] | None = None,
) -> IngestReport:
    """Write landed responses to daily snapshots, then validate and load them into the raw table.

    Snapshots are written first, so an invalid record cannot cause a response to be lost. Each poll
    loads atomically, and failed polls are recorded in the ``poll_problems`` table. Every step upserts
    by key, so an interrupted job is safe to rerun. ``after_load`` is called with the loaded rows.
    """
    spark = responses_df.sparkSession
    with scratch_scope():
        with session_settings(spark, _PARSED_WRITE_SETTINGS):
            classified_df = materialize(polls.with_outcome(responses_df))
        with session_settings(spark, _FILE_PER_TASK_SETTINGS):
            snapshots_written = snapshots.write_snapshots(
                classified_df, snapshot_folder
            )
            events_df = materialize(_get_live_events(classified_df))
        warehouse.poll_problems.upsert(
            polls.poll_problems(classified_df), polls.POLL_ORDER
        )
        warehouse.load_raw(events_df)
        if after_load:
            after_load(events_df)
        counts = dict(
            classified_df.groupBy("outcome").agg(F.count_distinct("poll_id")).collect()
        )
    counts_by_outcome = {outcome: counts.get(outcome, 0) for outcome in polls.OUTCOMES}
    report = IngestReport(counts_by_outcome, snapshots_written, warehouse.raw.count())
    log.info("%s", report)
    return report


def load_records(
    warehouse: Warehouse, records_df: DataFrame, batch_id: int | None = None
) -> None:
    """Upsert flat archived records into the raw table, keeping the latest valid record per event."""
    warehouse.load_raw(get_latest_events(records_df), batch_id)


def quarantine_rejected_records(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Upsert the records that ``load_records`` rejects into the ``rejected_records`` table."""
    warehouse.rejected_records.upsert(rejected(records_df), LOAD_ORDER)


def with_merge_action(
    merged_df: DataFrame, existing_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Label each row of a merged raw table as ``inserted``, ``replaced`` or ``kept``."""

    def flag_event_ids(df: DataFrame, flag_col: str) -> DataFrame:
        return df.select("event_id", F.lit(True).alias(flag_col))

    action = (
        F.when(F.col("in_batch").isNull(), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return (
        merged_df.join(flag_event_ids(existing_df, "was_stored"), "event_id", "left")
        .join(flag_event_ids(batch_df, "in_batch"), "event_id", "left")
        .select(*merged_df.columns, action.alias("merge_action"))
    )


def _get_live_events(classified_df: DataFrame) -> DataFrame:
    records_df = polls.explode_records(
        classified_df.where(F.col("outcome") == polls.LOADED).withColumn(
            "source_file", snapshots.snapshot_path("feed_id", "polled_at")
        ),
        "poll_id",
        "source_file",
        F.col("polled_at").alias("ingestion_time"),
    )
    return get_latest_validated_events(
        records_df, order=("ingestion_time", "poll_id", "record_pos")
    )
