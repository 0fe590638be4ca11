"""Feed availability metrics and detection of data loss between polls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.functions.status import (
    DEFAULT_FRESHNESS_THRESHOLDS,
    FreshnessThresholds,
    source_freshness_status,
)
from quakehouse.functions.times import hours_between, utc_date
from quakehouse.models.raw import with_typed_values
from quakehouse.operators.ordering import OrderedGroups, max_before
from quakehouse.operators.reuse import materialize
from quakehouse.sources import polls, snapshots


def count_daily_outcomes(polls_df: DataFrame) -> DataFrame:
    """Count poll outcomes and loaded records per feed and UTC day."""
    outcome = F.col("outcome")
    outcomes_df = polls.with_outcome(polls_df).select(
        "poll_id",
        "feed_id",
        utc_date("polled_at").alias("poll_date"),
        "outcome",
        F.when(outcome == polls.LOADED, F.size("records"))
        .otherwise(0)
        .alias("loaded_records"),
    )
    return (
        outcomes_df.distinct()
        .groupBy("feed_id", "poll_date")
        .agg(
            F.count("*").alias("polls"),
            *[
                F.count_if(outcome == name).alias(f"{name}_polls")
                for name in polls.OUTCOMES
            ],
            F.sum("loaded_records").alias("loaded_records"),
        )
    )


def find_outages(
    polls_df: DataFrame, thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS
) -> DataFrame:
    """Find gaps between a feed's valid polls over the warning threshold, with bad poll counts."""
    is_valid = F.col("good")
    poll_times_df = (
        polls.with_records(polls_df)
        .groupBy("feed_id", "polled_at")
        .agg(
            F.max(polls.is_valid_response()).alias("good"),
            F.count_distinct("poll_id").alias("polls"),
        )
    )
    valid_poll_time = F.when(is_valid, F.col("polled_at"))
    ordered_polls = OrderedGroups.of(poll_times_df, ["feed_id"], ["polled_at"])
    gap_hours = hours_between("gap_start", "gap_end")
    return (
        ordered_polls.measure(gap_start=max_before(valid_poll_time))
        .rows.groupBy("feed_id", "gap_start")
        .agg(
            F.max(valid_poll_time).alias("gap_end"),
            F.sum(F.when(is_valid, 0).otherwise(F.col("polls"))).alias("bad_polls"),
        )
        .where(gap_hours > thresholds.warn_hours)
        .select(
            "feed_id",
            "gap_start",
            "gap_end",
            gap_hours.alias("gap_hours"),
            source_freshness_status(gap_hours, thresholds).alias("status"),
            "bad_polls",
        )
    )


def find_overwritten_events(polls_df: DataFrame) -> DataFrame:
    """Find events that were loaded live but are missing from every replayable snapshot."""
    valid_polls_df = materialize(
        polls.with_outcome(polls_df)
        .where(polls.is_valid_response())
        .select("poll_id", "feed_id", "polled_at", "records", "replayable", "outcome")
    )

    def extract_events(df: DataFrame) -> DataFrame:
        ingestion_time = F.col("polled_at").alias("ingestion_time")
        return with_typed_values(polls.explode_records(df, "poll_id", ingestion_time))

    last_polls_df = snapshots.get_last_poll_per_day(
        valid_polls_df, "replayable", "records"
    )
    recoverable_df = (
        extract_events(last_polls_df.where("replayable")).select("event_id").distinct()
    )
    return (
        extract_events(valid_polls_df.where(F.col("outcome") == polls.LOADED))
        .groupBy("event_id")
        .agg(
            F.max("datetime").alias("event_datetime"),
            F.count_distinct("poll_id").alias("polls"),
            F.min("ingestion_time").alias("first_polled_at"),
            F.max("ingestion_time").alias("last_polled_at"),
            F.max("magnitude").alias("max_magnitude"),
        )
        .join(recoverable_df, "event_id", "left_anti")
    )


def find_unrecoverable_days(files_df: DataFrame) -> DataFrame:
    """Find date gaps between consecutive loadable snapshots in each feed folder.

    A feed has at most one snapshot per day, so window partitions are bounded by the number of days.
    """
    is_loadable = F.col("state") == snapshots.LOADABLE
    loadable_day = F.when(is_loadable, F.col("ingestion_date"))
    feed_window = Window.partitionBy("feed_folder").orderBy("ingestion_date")
    prev_loadable_day = F.max(loadable_day).over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.date_diff("last_day", "first_day") + 1
    return (
        snapshots.with_state(snapshots.parse_envelopes(files_df))
        .where(F.col("state") != snapshots.STRAY)
        .withColumn("feed_folder", F.split_part("file_path", F.lit("/"), F.lit(2)))
        .withColumn("first_day", F.date_add(prev_loadable_day, 1))
        .groupBy("feed_folder", "first_day")
        .agg(
            F.date_sub(F.max(loadable_day), 1).alias("last_day"),
            F.count_if(~is_loadable).alias("unusable_snapshots"),
        )
        .where(gap_days > 0)
        .select(
            "feed_folder",
            "first_day",
            "last_day",
            gap_days.alias("days"),
            "unusable_snapshots",
        )
    )
