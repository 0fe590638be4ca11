"""Single-row health summary of the catalog and the statuses derived from it."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions import status
from quakehouse.functions.status import (
    DEFAULT_FRESHNESS_THRESHOLDS,
    FreshnessThresholds,
)
from quakehouse.functions.times import hours_between, instant

_COUNT_FLAG_COLUMNS = {
    "high_magnitude_count": "is_high_magnitude",
    "major_earthquake_count": "is_major_earthquake",
    "invalid_magnitude_count": "NOT magnitude_valid",
    "invalid_depth_count": "NOT depth_valid",
    "unparseable_coord_count": "latitude IS NULL OR longitude IS NULL",
}


def to_summary(
    fact_df: DataFrame,
    clock: datetime | None = None,
    thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Summarize volume, magnitudes, freshness, invalid records and statuses as of ``clock`` or now.

    Every metric includes invalid values. An empty table yields null metrics and status ``OK``.
    """
    return summarize_at_times(fact_df, [clock], thresholds)


def summarize_at_times(
    fact_df: DataFrame,
    run_times: Sequence[datetime | None],
    thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Compute one summary row per run time in a single scan."""
    return summarize_subtotals(compute_subtotals(fact_df), run_times, thresholds)


def compute_subtotals(fact_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Pre-aggregate by event and ingestion date, so totals and distinct date counts can roll up."""
    return fact_df.groupBy(*extra_keys, "event_date", "ingestion_date").agg(
        F.count("*").alias("records"),
        F.count("magnitude").alias("magnitudes"),
        F.sum("magnitude").alias("magnitude_sum"),
        F.min("magnitude").alias("min_magnitude"),
        F.max("magnitude").alias("max_magnitude"),
        F.max("event_datetime").alias("latest_event_datetime"),
        F.max("ingestion_time").alias("latest_ingestion_time"),
        *[
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in _COUNT_FLAG_COLUMNS.items()
        ],
    )


def summarize_subtotals(
    subtotals_df: DataFrame,
    run_times: Sequence[datetime | None],
    thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Compute one summary row per run time from the output of ``compute_subtotals``."""
    totals_df = _compute_grand_totals(subtotals_df).withColumn(
        "run_time", F.explode(F.array(*map(instant, run_times)))
    )
    metrics_df = totals_df.select(
        "run_time",
        "total_records",
        "distinct_days_covered",
        F.round("min_magnitude", 1).alias("min_magnitude"),
        F.round("max_magnitude", 1).alias("max_magnitude"),
        F.round("avg_magnitude", 2).alias("avg_magnitude"),
        "high_magnitude_count",
        "major_earthquake_count",
        "latest_event_datetime",
        status.freshness_lag("latest_event_datetime", "run_time").alias(
            "freshness_lag_hours"
        ),
        "invalid_magnitude_count",
        "invalid_depth_count",
        "unparseable_coord_count",
        "latest_ingestion_time",
        "distinct_ingestion_dates",
    )
    return with_statuses(metrics_df, thresholds)


def with_statuses(
    metrics_df: DataFrame,
    thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Add freshness, anomaly and quality statuses, and the most severe as ``overall_status``."""
    status_columns = {
        "freshness_status": status.freshness_status(
            F.col("freshness_lag_hours"), thresholds
        ),
        "anomaly_status": status.warn_on_any(F.col("major_earthquake_count")),
        "quality_status": status.warn_on_any(
            F.col("invalid_magnitude_count"), F.col("invalid_depth_count")
        ),
    }
    overall_status = status.worst_status(*map(F.col, status_columns))
    return metrics_df.withColumns(status_columns).withColumn(
        "overall_status", overall_status
    )


def build_status_report(summary_df: DataFrame) -> DataFrame:
    """Select the main summary columns and add ``passed``: ``FAILED`` fails, ``WARNING`` passes."""
    return summary_df.select(
        "run_time",
        "total_records",
        "max_magnitude",
        "freshness_lag_hours",
        "overall_status",
        "freshness_status",
        "anomaly_status",
        "quality_status",
        (F.col("overall_status") != status.FAILED).alias("passed"),
    )


def compute_ingestion_freshness(
    raw_df: DataFrame,
    clock: datetime | None = None,
    thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Compute freshness from the latest ingestion time, regardless of event time."""
    age_hours = hours_between("latest_ingestion_time", instant(clock))
    return raw_df.agg(
        F.max("ingestion_time").alias("latest_ingestion_time")
    ).withColumns(
        {
            "age_hours": age_hours,
            "status": status.source_freshness_status(age_hours, thresholds),
        }
    )


def _compute_grand_totals(subtotals_df: DataFrame) -> DataFrame:
    max_columns = ("max_magnitude", "latest_event_datetime", "latest_ingestion_time")
    return subtotals_df.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_records"),
        _count_distinct_days("event_date").alias("distinct_days_covered"),
        _count_distinct_days("ingestion_date").alias("distinct_ingestion_dates"),
        F.min("min_magnitude").alias("min_magnitude"),
        F.try_divide(F.sum("magnitude_sum"), F.sum("magnitudes")).alias(
            "avg_magnitude"
        ),
        *[F.max(name).alias(name) for name in max_columns],
        *[F.sum(name).alias(name) for name in _COUNT_FLAG_COLUMNS],
    )


def _count_distinct_days(column: str) -> Column:
    """Count distinct dates without an extra shuffle; low cardinality makes ``collect_set`` safe."""
    return F.size(F.collect_set(column)).cast("bigint")
