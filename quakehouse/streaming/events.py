"""Streaming jobs that maintain event state, hourly counts and alerts from feed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.classes import is_major, magnitude_category
from quakehouse.functions.times import hour_start
from quakehouse.models.raw import LOAD_ORDER, normalize
from quakehouse.operators.frames import latest_by
from quakehouse.sources.table import Table
from quakehouse.streaming.landing import process_available_batches, process_new_records

# event_id is a hash of the event time, so the timestamp is only included for partition pruning.
_DATED_KEY_COLUMNS = ["event_id", "event_datetime"]


def track_latest_state(records: DataFrame, folder: str) -> Table:
    """Maintain a table with the latest version of each event, regardless of arrival order.

    Versions are compared by load order, so a late-arriving record never overwrites a newer one.
    """
    spark = records.sparkSession
    agg_table = Table(spark, f"{folder}/event_tallies", "event_datetime")
    state_table = Table(spark, f"{folder}/latest_state", "event_datetime")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = batch_df.select(
            *_DATED_KEY_COLUMNS,
            F.struct(*LOAD_ORDER, "magnitude").alias("first"),
            F.struct(*LOAD_ORDER, "magnitude", "depth_km", "feed_id").alias("last"),
            F.lit(1).cast("bigint").alias("records"),
        )
        agg_table.create_if_missing(updates_df.schema)
        days = agg_table.days_of(updates_df)
        by_event = (
            agg_table.read_days(days).union(updates_df).groupBy(*_DATED_KEY_COLUMNS)
        )
        merged_df = by_event.agg(F.min("first"), F.max("last"), F.sum("records"))
        agg_table.replace_days(days, merged_df.toDF(*updates_df.columns), batch_id)
        state_df = agg_table.read_days(days).select(
            *_DATED_KEY_COLUMNS,
            "last.magnitude",
            "last.depth_km",
            "last.feed_id",
            F.col("first.magnitude").alias("first_magnitude"),
            F.col("first.ingestion_time").alias("first_seen"),
            F.col("last.ingestion_time").alias("last_seen"),
            "records",
        )
        state_table.replace_days(days, state_df, batch_id, grouped=True)

    process_new_records(
        _select_accepted_records(records, "magnitude", "depth_km", "feed_id"),
        folder,
        process_batch,
    )
    return state_table


def track_hourly_counts(records: DataFrame, folder: str) -> Table:
    """Maintain event counts by hour and magnitude category, handling late events and revisions.

    A revision can lower a maximum or empty a category, which a running aggregate cannot handle.
    The latest event versions are therefore stored too, and affected day partitions are recomputed.
    """
    spark = records.sparkSession
    events_table = Table(spark, f"{folder}/current_events", "event_datetime")
    counts_table = Table(spark, f"{folder}/hourly_counts", "event_hour")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        events_table.create_if_missing(batch_df.schema)
        days = events_table.days_of(batch_df)
        versions_df = events_table.read_days(days).unionByName(batch_df)
        events_table.replace_days(
            days, latest_by(versions_df, _DATED_KEY_COLUMNS, LOAD_ORDER)
        )
        counts_df = (
            events_table.read_days(days)
            .groupBy(
                hour_start("event_datetime").alias("event_hour"),
                magnitude_category(F.col("magnitude")).alias("magnitude_category"),
            )
            .agg(
                F.count("*").alias("events"), F.max("magnitude").alias("max_magnitude")
            )
        )
        counts_table.replace_days(days, counts_df)

    process_available_batches(
        _select_accepted_records(records, "magnitude"), folder, process_batch
    )
    return counts_table


def raise_major_alerts(records: DataFrame, folder: str) -> Table:
    """Append one alert per event, in the batch in which any feed first reports it as major."""
    table = Table(records.sparkSession, f"{folder}/major_alerts", "event_datetime")
    load_order = F.struct(*LOAD_ORDER)
    report = F.struct(load_order.alias("turn"), "feed_id", "magnitude", "wilayah")
    alerts_df = (
        _select_accepted_records(records, "feed_id", "magnitude", "wilayah")
        .groupBy(*_DATED_KEY_COLUMNS)
        .agg(
            F.min(load_order).alias("first_turn"),
            F.min(F.when(is_major(F.col("magnitude")), report)).alias("report"),
        )
        .where(F.col("report").isNotNull())
        .select(
            "event_id",
            F.col("report.turn.ingestion_time").alias("alerted_at"),
            "report.feed_id",
            "event_datetime",
            "report.magnitude",
            "report.wilayah",
            (F.col("first_turn") < F.col("report.turn")).alias("is_upgrade"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.create_if_missing(batch_df.schema)
        table.append(
            batch_df.join(
                table.read_days(table.days_of(batch_df)), "event_id", "left_anti"
            )
        )

    process_available_batches(alerts_df, folder, process_batch, "update")
    return table


def _select_accepted_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    event_datetime = F.col("datetime").alias("event_datetime")
    return normalize(records).select(
        "event_id", event_datetime, *LOAD_ORDER, *extra_columns
    )
