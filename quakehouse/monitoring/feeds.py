"""Per-feed health, timeliness and cross-feed agreement metrics, computed from the flat archive."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions import status
from quakehouse.functions.classes import is_major, magnitude_valid
from quakehouse.functions.status import (
    DEFAULT_FRESHNESS_THRESHOLDS,
    FreshnessThresholds,
)
from quakehouse.functions.times import (
    HOUR,
    hours_between,
    instant,
    add_micros,
    utc_date,
)
from quakehouse.models.history import group_readings_by_event
from quakehouse.models.raw import LOAD_ORDER, normalize, with_typed_values
from quakehouse.operators import ordering
from quakehouse.operators.frames import latest_by
from quakehouse.operators.joins import salted_join
from quakehouse.operators.ordering import OrderedGroups
from quakehouse.operators.reuse import materialize


def compute_feed_status(
    sources: DataFrame,
    records_df: DataFrame,
    clock: datetime | None = None,
    default_thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Compute each registered feed's status using its own freshness thresholds or the defaults."""
    magnitude = F.col("magnitude")
    totals_df = (
        _get_latest_per_feed(records_df, "magnitude", "datetime")
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("total_records"),
            F.count_if(is_major(magnitude)).alias("major_earthquake_count"),
            F.count_if(~magnitude_valid(magnitude)).alias("invalid_magnitude_count"),
            F.max("datetime").alias("latest_event"),
        )
    )
    now = instant(clock)
    feed_thresholds = FreshnessThresholds(
        F.coalesce("freshness_warn_hours", F.lit(default_thresholds.warn_hours)),
        F.coalesce("freshness_fail_hours", F.lit(default_thresholds.fail_hours)),
    )
    overall_status = status.worst_status(
        status.freshness_status(
            status.freshness_lag("latest_event", now), feed_thresholds
        ),
        status.warn_on_any(
            F.col("major_earthquake_count"), F.col("invalid_magnitude_count")
        ),
    )
    return sources.join(totals_df, "feed_id", "left").select(
        "feed_id",
        F.coalesce("total_records", F.lit(0)).alias("total_records"),
        "major_earthquake_count",
        "invalid_magnitude_count",
        hours_between("latest_event", now).alias("lag_hours"),
        overall_status.alias("overall_status"),
    )


def find_breach_episodes(
    records_df: DataFrame,
    clock: datetime | None = None,
    thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Find periods up to ``clock`` when a feed's freshness lag exceeded the failure threshold.

    A delivery keeps its feed fresh from ingestion until its latest event's age hits the threshold.
    Breaches are the gaps between those intervals. Zero-length sentinel intervals at the feed's
    first delivery and at ``clock`` bound the monitored period.
    """
    now = instant(clock)
    ingestion_time = F.col("ingestion_time")
    fresh_until = F.col("fresh_until")
    deliveries_df = materialize(
        normalize(records_df.where(ingestion_time < now))
        .groupBy("feed_id", "ingestion_time")
        .agg(
            add_micros(F.max("datetime"), int(thresholds.fail_hours * HOUR)).alias(
                "fresh_until"
            )
        )
    )
    sentinels_df = (
        deliveries_df.groupBy("feed_id")
        .agg(F.array(F.min(ingestion_time), now).alias("ends"))
        .select("feed_id", F.explode("ends").alias("ingestion_time"))
        .withColumn("fresh_until", ingestion_time)
    )
    intervals_df = deliveries_df.where(fresh_until > ingestion_time).unionByName(
        sentinels_df
    )
    return (
        OrderedGroups.of(intervals_df, ["feed_id"], ["ingestion_time", "fresh_until"])
        .measure(breach_start=ordering.max_before(fresh_until))
        .rows.where(F.col("breach_start") < ingestion_time)
        .select(
            "feed_id",
            "breach_start",
            ingestion_time.alias("breach_end"),
            hours_between("breach_start", ingestion_time).alias("duration_hours"),
            (ingestion_time == now).alias("ongoing"),
        )
    )


def summarize_daily_loads(records_df: DataFrame) -> DataFrame:
    """Count rejected, first-seen, revised and unchanged records per feed and day.

    Rejected records have a null key and form one extra group, so a single pass covers all records.
    """
    prev_reading = F.col("before")
    is_accepted = F.col("event_id").isNotNull()
    lagged_readings = group_readings_by_event(
        with_typed_values(records_df), records_df.count()
    ).measure(before=ordering.lag(F.col("reading")))
    return lagged_readings.rows.groupBy(
        "feed_id", utc_date("ingestion_time").alias("ingestion_date")
    ).agg(
        F.count_distinct("delivery_id").alias("deliveries"),
        F.count("*").alias("records"),
        F.count_if(~is_accepted).alias("rejected"),
        F.count_if(is_accepted & prev_reading.isNull()).alias("first_seen"),
        F.count_if(is_accepted & (prev_reading != F.col("reading"))).alias("revised"),
        F.count_if(is_accepted & (prev_reading == F.col("reading"))).alias("unchanged"),
    )


def compute_arrival_delays(records_df: DataFrame) -> DataFrame:
    """Compute each feed's exact distribution of hours from event time to first delivery."""
    delay = F.col("delay")
    delays_df = (
        normalize(records_df)
        .groupBy("feed_id", "event_id")
        .agg(F.min(hours_between("datetime", "ingestion_time")).alias("delay"))
    )
    return (
        OrderedGroups.of(delays_df, ["feed_id"], ["delay", "event_id"])
        .measure(rank=ordering.row_number(), size=ordering.group_size())
        .rows.groupBy("feed_id")
        .agg(
            F.count("*").alias("events"),
            F.max(F.when(_is_percentile(50), delay)).alias("median_hours"),
            F.max(F.when(_is_percentile(95), delay)).alias("p95_hours"),
            F.max(delay).alias("max_hours"),
            F.count_if(delay > DEFAULT_FRESHNESS_THRESHOLDS.warn_hours).alias(
                "over_2h"
            ),
            F.count_if(delay > DEFAULT_FRESHNESS_THRESHOLDS.fail_hours).alias(
                "over_12h"
            ),
            F.count_if(delay < 0).alias("negative"),
        )
    )


def compute_magnitude_agreement(records_df: DataFrame) -> DataFrame:
    """Compare each feed's valid magnitudes with the cross-feed median for the same event."""
    magnitude = F.col("magnitude")
    latest_df = _get_latest_per_feed(records_df, "magnitude").where(
        magnitude_valid(magnitude)
    )
    ordered_magnitudes = OrderedGroups.of(
        latest_df, ["event_id"], ["magnitude", "feed_id"]
    )
    consensus_df = (
        ordered_magnitudes.measure(
            rank=ordering.row_number(), size=ordering.group_size()
        )
        .rows.where(_is_percentile(50) & (F.col("size") > 1))
        .select("event_id", magnitude.alias("consensus"))
    )
    deviation = magnitude - F.col("consensus")
    return (
        salted_join(
            ordered_magnitudes.rows, consensus_df, ["event_id"], spread_by="feed_id"
        )
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("shared_events"),
            F.count_if(deviation > 0).alias("above_consensus"),
            F.count_if(deviation < 0).alias("below_consensus"),
            F.avg(F.abs(deviation)).alias("mean_abs_deviation"),
            F.max(F.abs(deviation)).alias("max_abs_deviation"),
        )
    )


def compute_feed_contributions(records_df: DataFrame) -> DataFrame:
    """Count the events each feed delivered: in total, before any other feed, and exclusively.

    A feed with no first or exclusive events could be dropped without delaying or losing any event.
    """
    feed_events_df = materialize(
        normalize(records_df)
        .groupBy("feed_id", "event_id")
        .agg(F.min(F.struct(*LOAD_ORDER)).alias("turn"))
    )
    first_delivery_counts_df = (
        feed_events_df.groupBy("event_id")
        .agg(F.min_by("feed_id", "turn").alias("feed_id"), F.count("*").alias("feeds"))
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("first_events"),
            F.count_if(F.col("feeds") == 1).alias("sole_events"),
        )
    )
    totals_df = feed_events_df.groupBy("feed_id").agg(F.count("*").alias("events"))
    return totals_df.join(first_delivery_counts_df, "feed_id", "left").fillna(
        0, ["first_events", "sole_events"]
    )


def _get_latest_per_feed(records_df: DataFrame, *value_columns: str) -> DataFrame:
    """Return the latest record for each feed and event."""
    keys = ["feed_id", "event_id"]
    versions_df = normalize(records_df).select(*keys, *LOAD_ORDER, *value_columns)
    return latest_by(versions_df, keys, LOAD_ORDER).select(*keys, *value_columns)


def _is_percentile(percentile: int) -> Column:
    return F.col("rank") == ordering.nearest_rank(F.col("size"), percentile)
