"""Backfill the raw table by replaying stored snapshots, and preview a replay's size and impact."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.functions.parsing import event_identity, event_key
from quakehouse.models.history import reading
from quakehouse.models.raw import get_latest_validated_events
from quakehouse.operators.joins import salted_join
from quakehouse.operators.ordering import with_global_row_number
from quakehouse.operators.reuse import cached, materialize
from quakehouse.plans.warehouse import Warehouse
from quakehouse.sources import snapshots
from quakehouse.sources.extracts import update_file_report
from quakehouse.sources.snapshots import ALL_DATES, LOADABLE, DateRange

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplayReport:
    """Metrics for one replay. ``files`` counts by state; records are counted before deduplication."""

    files: dict[str, int]
    records_processed: int
    raw_rows: int


def replay(
    warehouse: Warehouse, files_df: DataFrame, date_range: DateRange = ALL_DATES
) -> ReplayReport:
    """Replay the JSON snapshots in a date range. Files outside the range are not parsed."""
    return replay_envelopes(warehouse, snapshots.parse_envelopes(files_df, date_range))


def replay_envelopes(
    warehouse: Warehouse, envelopes_df: DataFrame, batch_id: int | None = None
) -> ReplayReport:
    """Replay parsed snapshots, from JSON or from the Parquet archive, in a single merge.

    This is equivalent to loading them sequentially in path order (oldest first). Unreadable and
    rejected snapshots are skipped entirely and recorded in the ``snapshot_problems`` table.
    """
    with cached(snapshots.with_state(envelopes_df)) as classified_df:
        state_totals = (
            classified_df.groupBy("state")
            .agg(F.count("*"), F.sum(F.array_size("records")))
            .collect()
        )
        update_file_report(
            warehouse.snapshot_problems,
            classified_df,
            snapshots.snapshot_problems(classified_df),
        )
        warehouse.load_raw(_get_replayed_events(classified_df), batch_id)
    report = ReplayReport(
        files=dict.fromkeys(snapshots.STATES, 0)
        | {state: count for state, count, _ in state_totals},
        records_processed=sum(
            record_count for state, _, record_count in state_totals if state == LOADABLE
        ),
        raw_rows=warehouse.raw.count(),
    )
    log.info("%s", report)
    return report


def dry_run(files_df: DataFrame, date_range: DateRange = ALL_DATES) -> DataFrame:
    """List the snapshots a replay would process, numbered in replay order, using only file paths."""
    snapshots_df = (
        files_df.where(date_range.admits_path(F.col("file_path")))
        .select(
            "file_path", snapshots.snapshot_date("file_path").alias("ingestion_date")
        )
        .where(F.col("ingestion_date").isNotNull())
    )
    return with_global_row_number(snapshots_df, ["file_path"], "replay_order")


def dry_run_requests(files_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the ``dry_run`` result for every request in ``requests_df``.

    Paths sort by date, so each request covers a contiguous range of the global order. Snapshots are
    numbered once, and each request subtracts the number of snapshots that precede its range.
    """
    numbered_df = dry_run(files_df)
    day_starts_df = numbered_df.groupBy("ingestion_date").agg(
        F.min("replay_order").alias("day_start")
    )
    offset = F.min("day_start").over(Window.partitionBy("request_id")) - 1
    request_days_df = _join_requests_to_days(requests_df, day_starts_df).select(
        "request_id", "ingestion_date", offset.alias("skipped")
    )
    return salted_join(
        numbered_df, request_days_df, ["ingestion_date"], spread_by="file_path"
    ).select(
        "request_id",
        "file_path",
        "ingestion_date",
        (F.col("replay_order") - F.col("skipped")).alias("replay_order"),
    )


def compute_request_totals(files_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Count snapshots found, loadable snapshots, records and distinct events for each request.

    Snapshots are parsed once, even if requests overlap. An event is counted only on its first date
    in a request's range, where its previous occurrence is absent or precedes the range. This gives
    exact distinct counts from a small table of daily aggregates.
    """
    previous_date = F.col("seen_before")
    is_first_in_range = previous_date.isNull() | (previous_date < F.col("date_from"))

    def sum_or_zero(value: Column | str, name: str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).alias(name)

    request_days_df = _join_requests_to_days(
        requests_df, _count_occurrences_by_day(files_df)
    )
    return request_days_df.groupBy("request_id").agg(
        sum_or_zero("snapshots_found", "snapshots_found"),
        sum_or_zero("snapshots_loadable", "snapshots_loadable"),
        sum_or_zero("records_processed", "records_processed"),
        sum_or_zero(F.when(is_first_in_range, F.col("events")), "distinct_events"),
    )


def compute_replay_impact(
    files_df: DataFrame, raw_df: DataFrame, date_range: DateRange = ALL_DATES
) -> DataFrame:
    """Return the events a replay would insert, update, or revert to an older magnitude or depth."""
    classified_df = snapshots.with_state(
        snapshots.parse_envelopes(files_df, date_range)
    )
    replayed_df = _get_replayed_events(classified_df).select(
        "event_id", reading().alias("replayed"), "ingestion_time", "source_file"
    )
    stored_df = raw_df.select(
        "event_id",
        reading().alias("stored"),
        F.col("ingestion_time").alias("stored_time"),
    )
    effect = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("ingestion_time") < F.col("stored_time"), "reverted")
        .otherwise("updated")
    )
    return (
        replayed_df.join(stored_df, "event_id", "left")
        .where(~F.col("replayed").eqNullSafe(F.col("stored")))
        .select(
            "event_id",
            effect.alias("effect"),
            *[
                F.col(side)[field].alias(f"{side}_{field}")
                for side in ("stored", "replayed")
                for field in ("magnitude", "depth_km")
            ],
            "source_file",
        )
    )


def _get_replayed_events(classified_df: DataFrame) -> DataFrame:
    records_df = snapshots.extract_snapshot_records(
        classified_df.where(F.col("state") == LOADABLE)
    )
    return get_latest_validated_events(records_df, order=("source_file", "record_pos"))


def _count_occurrences_by_day(files_df: DataFrame) -> DataFrame:
    """Aggregate counts by ingestion date and ``seen_before``, the event's previous ingestion date."""
    is_loadable = F.col("state") == LOADABLE
    record = F.col("record")
    is_first_in_file = F.coalesce("record_pos", F.lit(0)) == 0
    event_day_counts_df = (
        snapshots.with_state(snapshots.parse_envelopes(files_df))
        .where(F.col("ingestion_date").isNotNull())
        .select(
            "ingestion_date",
            "state",
            F.posexplode_outer(F.when(is_loadable, F.col("records"))).alias(
                "record_pos", "record"
            ),
        )
        .groupBy(
            event_key(event_identity(record["DateTime"], record["Coordinates"])).alias(
                "event_id"
            ),
            "ingestion_date",
        )
        .agg(
            F.count_if(is_first_in_file).alias("snapshots_found"),
            F.count_if(is_first_in_file & is_loadable).alias("snapshots_loadable"),
            F.count("record_pos").alias("records_processed"),
        )
    )
    event_window = Window.partitionBy("event_id").orderBy("ingestion_date")
    sum_cols = ("snapshots_found", "snapshots_loadable", "records_processed")
    return (
        event_day_counts_df.withColumn(
            "seen_before", F.lag("ingestion_date").over(event_window)
        )
        .groupBy("ingestion_date", "seen_before")
        .agg(
            F.count("event_id").alias("events"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )


def _join_requests_to_days(requests_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Left join each request to the rows of ``daily_df`` in its date range.

    Requests are exploded to one row per ingestion date, which turns the range join into an
    equi-join. The fan-out is bounded by the number of calendar days.
    """
    daily_df = materialize(daily_df)
    ingestion_dates = daily_df.agg(F.collect_set("ingestion_date")).scalar()

    def is_in_range(day: Column) -> Column:
        return (day >= F.coalesce("date_from", day)) & (
            day <= F.coalesce("date_to", day)
        )

    exploded_df = requests_df.withColumn("_dates", ingestion_dates).select(
        *requests_df.columns,
        F.explode_outer(F.filter("_dates", is_in_range)).alias("ingestion_date"),
    )
    return exploded_df.join(daily_df, "ingestion_date", "left")
