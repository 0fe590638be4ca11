"""Audits that reconstruct the state of past model runs from the archive without rerunning them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.functions.classes import depth_valid, is_major, magnitude_valid
from quakehouse.functions.status import (
    DEFAULT_FRESHNESS_THRESHOLDS,
    FreshnessThresholds,
    freshness_lag,
)
from quakehouse.functions.times import HOUR, period_index
from quakehouse.models.history import reading
from quakehouse.models.raw import LOAD_ORDER, normalize
from quakehouse.models.summary import with_statuses
from quakehouse.operators import ordering
from quakehouse.operators.frames import latest_by
from quakehouse.operators.joins import lookup_join, salted_join
from quakehouse.operators.ordering import OrderedGroups
from quakehouse.operators.reuse import materialize


def with_run_time(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add the ``run_time`` of the first run at or after each row's ingestion; drop unmatched rows.

    Each run is exploded into one row per hour since the previous run, which turns the as-of join
    into an equi-join on the hour.
    """
    ordered_runs = OrderedGroups.of(
        runs_df.select("run_time").distinct(), [], ["run_time"]
    )
    first_hour = ordered_runs.rows.agg(period_index(F.min("run_time"), HOUR)).first()[0]
    hour_buckets = F.sequence(
        period_index(F.coalesce("_since", "run_time"), HOUR),
        period_index("run_time", HOUR),
    )
    intervals_df = ordered_runs.measure(_since=ordering.lag(F.col("run_time"))).rows
    runs_by_hour_df = materialize(
        intervals_df.withColumn("_hour", F.explode(hour_buckets))
    )

    ingestion_time = F.col("ingestion_time")
    prev_run_time = F.col("_since")
    hourly_df = df.withColumn(
        "_hour", F.greatest(period_index(ingestion_time, HOUR), F.lit(first_hour))
    )
    return (
        lookup_join(hourly_df, runs_by_hour_df, ["_hour"], spread_by="*")
        .where(
            (ingestion_time <= F.col("run_time"))
            & (prev_run_time.isNull() | (ingestion_time > prev_run_time))
        )
        .drop("_hour", "_since")
    )


def compute_health_by_run(
    records_df: DataFrame,
    runs_df: DataFrame,
    thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Compute the catalog health summary as of each past run.

    Each new event version contributes only a delta to the counts. A running sum over the runs
    gives the totals, so the cost is not multiplied by the number of runs.
    """
    magnitude = F.col("magnitude")
    depth = F.col("depth_km")
    flags = {
        "total_records": F.lit(True),
        "major_earthquake_count": is_major(magnitude),
        "invalid_magnitude_count": ~magnitude_valid(magnitude),
        "invalid_depth_count": depth.isNotNull() & ~depth_valid(depth),
    }
    versions_df = with_run_time(normalize(records_df), runs_df).select(
        "event_id",
        "run_time",
        *LOAD_ORDER,
        "datetime",
        *[flag.cast("int").alias(name) for name, flag in flags.items()],
    )
    # Deduplicate to at most one row per event and run, however often the event was delivered.
    latest_per_run_df = latest_by(versions_df, ["event_id", "run_time"], LOAD_ORDER)
    event_window = Window.partitionBy("event_id").orderBy("run_time")
    deltas_df = latest_per_run_df.select(
        "run_time",
        "datetime",
        *[
            (F.col(name) - F.lag(name, 1, 0).over(event_window)).alias(name)
            for name in flags
        ],
    )
    run_deltas_df = (
        deltas_df.unionByName(runs_df.select("run_time"), allowMissingColumns=True)
        .groupBy("run_time")
        .agg(
            F.max("datetime").alias("newest"),
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(f"{name}_change")
                for name in flags
            ],
        )
    )
    running_totals = OrderedGroups.of(run_deltas_df, [], ["run_time"]).measure(
        newest_before=ordering.max_before(F.col("newest")),
        **{name: ordering.running_sum(F.col(f"{name}_change")) for name in flags},
    )

    total_column, *count_columns = flags
    latest_event_time = F.greatest("newest", "newest_before")
    metrics_df = runs_df.join(running_totals.rows, "run_time").select(
        "run_id",
        "run_time",
        total_column,
        *[
            F.when(F.col(total_column) > 0, F.col(name)).alias(name)
            for name in count_columns
        ],
        latest_event_time.alias("latest_event_datetime"),
        freshness_lag(latest_event_time, "run_time").alias("freshness_lag_hours"),
    )
    return with_statuses(metrics_df, thresholds).drop(
        "freshness_lag_hours", "anomaly_status", "quality_status"
    )


def find_fact_drift(records_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Find events that are ``missing`` from an append-only fact table or ``stale`` in it.

    An event can only be inserted by the first run that sees it, and only if it is newer than the
    high-water mark: the latest event time seen by earlier runs.
    """
    version_fields = (*LOAD_ORDER, reading().alias("reading"))
    negated_run_time = (-F.unix_micros("run_time")).alias("earliness")
    events_df = materialize(
        with_run_time(normalize(records_df), runs_df)
        .groupBy("event_id")
        .agg(
            F.max("datetime").alias("event_datetime"),
            F.min("run_time").alias("first_run_time"),
            F.max(F.struct(negated_run_time, *version_fields))["reading"].alias(
                "entered"
            ),
            F.max(F.struct(*version_fields))["reading"].alias("rebuilt"),
        )
    )
    latest_by_run_df = events_df.groupBy("first_run_time").agg(
        F.max("event_datetime").alias("newest")
    )
    watermarks = OrderedGroups.of(latest_by_run_df, [], ["first_run_time"]).measure(
        mark=ordering.max_before(F.col("newest"))
    )
    is_inserted = F.col("mark").isNull() | (F.col("event_datetime") > F.col("mark"))
    return (
        salted_join(
            events_df, watermarks.rows, ["first_run_time"], spread_by="event_id"
        )
        .where(~is_inserted | (F.col("entered") != F.col("rebuilt")))
        .select(
            "event_id",
            F.when(is_inserted, "stale").otherwise("missing").alias("drift"),
            "event_datetime",
            "first_run_time",
            F.when(is_inserted, F.col("entered.magnitude")).alias("fact_magnitude"),
            F.col("rebuilt.magnitude").alias("rebuilt_magnitude"),
        )
    )
