"""Listings and time series over the whole catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.functions.classes import HIGH_MAGNITUDE
from quakehouse.functions.times import hour_start, local_date, local_hour, utc_month
from quakehouse.operators.ordering import with_global_row_number


def at_or_above(events: DataFrame, magnitude: float = HIGH_MAGNITUDE) -> DataFrame:
    """Return events of at least ``magnitude``, including implausibly large ones."""
    return events.where(F.col("magnitude") >= magnitude).select(
        "event_id", "event_datetime", "wilayah", "magnitude", "magnitude_category"
    )


def get_latest_events(events: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` events with their rank. Each task emits only its local top N."""
    newest_first = (F.desc("event_datetime"), "event_id")
    rank = F.row_number().over(Window.orderBy(*newest_first))
    return (
        events.orderBy(*newest_first)
        .limit(count)
        .select(rank.alias("recency_rank"), "*")
    )


def rank_by_depth(events: DataFrame) -> DataFrame:
    """Assign each event a global row number ordered by depth, nulls last."""
    depths = events.select("event_id", "depth_km")
    return with_global_row_number(
        depths, [F.asc_nulls_last("depth_km"), "event_id"], "sort_position"
    )


def daily_series(events: DataFrame) -> DataFrame:
    """Compute daily counts and radiated energy, filling gaps in the catalog's date range.

    The window functions run after aggregation, over one row per calendar day.
    """
    valid_magnitude = F.when(F.col("magnitude_valid"), F.col("magnitude"))
    active_days = events.groupBy("event_date").agg(
        F.struct(
            F.count("*").alias("events"),
            F.count_if("is_high_magnitude").alias("high_magnitude_count"),
            F.count_if("is_major_earthquake").alias("major_earthquake_count"),
            F.max(valid_magnitude).alias("max_valid_magnitude"),
            F.sum(F.pow(10, 1.5 * valid_magnitude + 4.8)).alias("energy_joules"),
        ).alias("totals")
    )
    date_window = Window.orderBy("event_date")
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("event_date").over(date_window), 1), "event_date"
    )
    all_days = (
        active_days.select(
            "totals", F.sequence("event_date", fill_end_date).alias("dates")
        )
        .select("totals", F.posexplode("dates").alias("days_since", "event_date"))
        .select(
            "event_date",
            F.when(F.col("days_since") == 0, F.col("totals")).alias("totals"),
        )
        .select("event_date", "totals.*")
        .fillna(
            0,
            [
                "events",
                "high_magnitude_count",
                "major_earthquake_count",
                "energy_joules",
            ],
        )
    )
    return all_days.withColumns(
        {
            "events_7d": F.sum("events").over(
                date_window.rowsBetween(-6, Window.currentRow)
            ),
            "events_to_date": F.sum("events").over(date_window),
        }
    )


def hourly_series(events: DataFrame, time_zone: str) -> DataFrame:
    """Count events per hour in ``time_zone``, with each hour's share of the local daily total."""
    hourly_counts = events.groupBy(
        hour_start("event_datetime", time_zone).alias("event_hour")
    ).agg(
        F.count("*").alias("events"),
        F.count_if("is_high_magnitude").alias("high_magnitude_count"),
    )
    share = F.col("events") / F.sum("events").over(Window.partitionBy("local_date"))
    return hourly_counts.select(
        "event_hour",
        local_date("event_hour", time_zone).alias("local_date"),
        local_hour("event_hour", time_zone).alias("local_hour"),
        "events",
        "high_magnitude_count",
    ).withColumn("share_of_day", share)


def class_cube(events: DataFrame) -> DataFrame:
    """Aggregate events by month, magnitude category and depth category; ``all`` marks subtotals.

    Pre-aggregating at the finest grain keeps the cube from expanding each event into eight rows.
    """
    dimensions = ("event_month", "magnitude_category", "depth_category")
    pre_aggregated = (
        events.withColumn("event_month", utc_month("event_datetime"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("rows"),
            F.sum("magnitude").alias("magnitude_sum"),
            F.count("depth_km").alias("depths"),
            F.sum("depth_km").alias("depth_sum"),
        )
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.sum("rows").alias("events"),
            (F.sum("magnitude_sum") / F.sum("rows")).alias("avg_magnitude"),
            F.try_divide(F.sum("depth_sum"), F.sum("depths")).alias("avg_depth_km"),
            (F.sum("rows") - F.sum("depths")).alias("unknown_depths"),
        )
        .fillna("all", dimensions)
    )
