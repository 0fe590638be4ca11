"""Revision history of each event's magnitude and depth across deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.classes import magnitude_category
from quakehouse.models.raw import LOAD_ORDER, RECORD_KEY, normalize
from quakehouse.operators import ordering
from quakehouse.operators.ordering import OrderedGroups
from quakehouse.operators.sizing import repartition_by_row_count


def reading() -> Column:
    """Return a struct of the columns tracked for changes. Struct fields compare null-safely."""
    return F.struct("magnitude", "depth_km")


def group_readings_by_event(normalized: DataFrame, max_rows: int) -> OrderedGroups:
    """Deduplicate readings and group them by event across all feeds.

    ``max_rows`` is an upper bound on the row count, used only to choose the number of partitions.
    """
    readings = normalized.select(
        "event_id", *LOAD_ORDER, "feed_id", reading().alias("reading")
    )
    deduplicated = repartition_by_row_count(readings, RECORD_KEY, max_rows).distinct()
    return OrderedGroups.of(deduplicated, ["event_id"], LOAD_ORDER)


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive identical readings."""
    readings = group_readings_by_event(normalize(records), records.count()).measure(
        before=ordering.lag(F.col("reading")),
        position=ordering.row_number(),
        event_records=ordering.group_size(),
    )
    versions = readings.where(~F.col("reading").eqNullSafe(F.col("before"))).measure(
        version_no=ordering.row_number(),
        successor=ordering.lead(F.struct("ingestion_time", "position")),
    )
    end_position = F.coalesce("successor.position", F.col("event_records") + 1)
    return versions.rows.select(
        "event_id",
        "version_no",
        "reading.*",
        "feed_id",
        F.col("ingestion_time").alias("valid_from"),
        F.col("successor.ingestion_time").alias("valid_to"),
        F.col("successor").isNull().alias("is_current"),
        (end_position - F.col("position")).alias("records"),
    )


def get_first_and_latest_readings(records: DataFrame) -> DataFrame:
    """Return ``first`` and ``latest`` structs of load order, magnitude and depth for each event."""
    version = F.struct(*LOAD_ORDER, "magnitude", "depth_km")
    return (
        normalize(records)
        .groupBy("event_id")
        .agg(F.min(version).alias("first"), F.max(version).alias("latest"))
    )


def count_class_transitions(records: DataFrame) -> DataFrame:
    """Count events by their first and latest magnitude category."""
    first = F.col("first.magnitude")
    latest = F.col("latest.magnitude")
    return (
        get_first_and_latest_readings(records)
        .groupBy(
            magnitude_category(first).alias("first_category"),
            magnitude_category(latest).alias("latest_category"),
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(first != latest).alias("revised_events"),
        )
    )
