"""Event analytics by region and place names parsed from free-text fields."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.functions.text import felt_entries, region_name
from quakehouse.operators.reuse import materialize

# Minimum intensity classified as strong shaking.
STRONG_SHAKING = 5


def largest_per_region(events: DataFrame, count: int = 3) -> DataFrame:
    """Return each region's top ``count`` valid events by magnitude, with its total event count.

    The rank filter lets Spark limit each region to ``count`` rows per task before the shuffle.
    Totals are aggregated separately, since counting in the same window would prevent that.
    """
    region = region_name(F.col("wilayah")).alias("region")
    events_with_region = materialize(
        events.where("magnitude_valid").select(
            region, "event_id", "event_datetime", "magnitude"
        )
    ).where(F.col("region") != "")
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("magnitude"), F.desc("event_datetime"), "event_id"
    )
    rank = F.row_number().over(rank_window).alias("magnitude_rank")
    top_events = events_with_region.select(
        "region", rank, "event_id", "event_datetime", "magnitude"
    ).where(F.col("magnitude_rank") <= count)
    return top_events.join(
        events_with_region.groupBy("region").agg(F.count("*").alias("region_events")),
        "region",
    )


def felt_places(events: DataFrame, *kept: str) -> DataFrame:
    """Return one row per event and ``place`` with the highest ``intensity`` reported there.

    Places are deduplicated within each event's array, which avoids a shuffle.
    """
    entries = F.col("_entries")

    def is_last_entry_for_place(entry: Column, index: Column) -> Column:
        return ~entry["place"].eqNullSafe(F.get(entries, index + 1)["place"])

    sorted_entries = events.withColumn(
        "_entries", F.sort_array(felt_entries(F.col("dirasakan")))
    )
    return sorted_entries.select(
        "event_id", *kept, F.inline(F.filter(entries, is_last_entry_for_place))
    )


def shaking_history(events: DataFrame) -> DataFrame:
    """Summarise shaking frequency and intensity per place, with its highest-intensity event."""
    intensity = F.col("intensity")
    strongest_then_latest = F.struct(
        (-intensity).alias("weakness"),
        (-F.unix_micros("event_datetime")).alias("age"),
        "event_id",
        "magnitude",
    )
    worst_event = F.min(strongest_then_latest)
    return (
        felt_places(events, "event_datetime", "event_date", "magnitude")
        .groupBy("place")
        .agg(
            F.count("*").alias("felt_events"),
            F.count_if(intensity >= STRONG_SHAKING).alias("strong_shaking_events"),
            F.count_distinct("event_date").alias("felt_days"),
            F.max("event_datetime").alias("last_felt_at"),
            F.max(intensity).alias("max_intensity"),
            worst_event["event_id"].alias("worst_event_id"),
            worst_event["magnitude"].alias("worst_event_magnitude"),
        )
    )
