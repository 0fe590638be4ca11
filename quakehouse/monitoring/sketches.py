"""Approximate aggregates using fixed-size sketches, which keep shuffles small at any table size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.functions.classes import is_valid_depth, magnitude_valid
from quakehouse.functions.times import utc_date, utc_month

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (10, 50, 90, 99)

_EVENT_KEY_COLUMNS = ("datetime_text", "coordinates")


def estimate_distinct_events_by_day(records_df: DataFrame) -> DataFrame:
    """Estimate distinct events delivered per day, over the trailing 7 days, and to date.

    Each day's sketch is built once. Longer periods union the sketches over one row per day.
    """
    key_hash = F.when(_has_event_key(), F.xxhash64(*_EVENT_KEY_COLUMNS))
    daily_sketches_df = records_df.groupBy(
        utc_date("ingestion_time").alias("ingestion_date")
    ).agg(
        F.count("*").alias("delivered_rows"),
        F.hll_sketch_agg(key_hash, HLL_PRECISION).alias("sketch"),
    )
    date_window = Window.orderBy(F.unix_date("ingestion_date"))

    def estimate_distinct_since(start_offset: int):
        range_window = date_window.rangeBetween(start_offset, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(range_window))

    return daily_sketches_df.select(
        "ingestion_date",
        "delivered_rows",
        F.hll_sketch_estimate("sketch").alias("events_day"),
        estimate_distinct_since(-6).alias("events_7d"),
        estimate_distinct_since(Window.unboundedPreceding).alias("events_to_date"),
    )


def estimate_monthly_quantiles(events_df: DataFrame) -> DataFrame:
    """Estimate quantiles of valid magnitudes and depths, per month and for ``all`` months."""
    magnitude = F.col("magnitude")
    depth = F.col("depth_km")
    values_df = (
        events_df.select(
            utc_month("event_datetime").alias("event_month"),
            F.when(magnitude_valid(magnitude), magnitude).alias("magnitude"),
            F.when(is_valid_depth(depth), depth).alias("depth_km"),
        )
        .unpivot("event_month", ["magnitude", "depth_km"], "measure", "value")
        .where(F.col("value").isNotNull())
    )
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        values_df.groupingSets(
            [["event_month", "measure"], ["measure"]], "event_month", "measure"
        )
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            F.coalesce("event_month", F.lit("all")).alias("event_month"),
            "measure",
            "n",
            *[F.col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)],
        )
    )


def find_heavy_hitters(records_df: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find events whose fraction of all delivered rows is at least ``min_support``.

    A frequent-items sketch yields a bounded candidate list with no false negatives.
    A second scan counts the candidates exactly and groups all other rows under a null key.
    """
    key_hash = F.xxhash64(*_EVENT_KEY_COLUMNS)
    keyed_df = records_df.where(_has_event_key())
    hashes_df = keyed_df.select(key_hash.alias("fingerprint"))
    candidate_hashes = hashes_df.freqItems(["fingerprint"], min_support / 2).first()[0]

    candidate_key = F.when(
        key_hash.isin(candidate_hashes), F.struct(*_EVENT_KEY_COLUMNS)
    ).alias("event")
    counts_df = keyed_df.groupBy(candidate_key).agg(
        F.count("*").alias("estimated_rows")
    )
    return (
        counts_df.withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy())
        )
        .where(F.col("event").isNotNull())
        .where(F.col("estimated_rows") / F.col("total_rows") >= min_support)
        .select("event.*", "estimated_rows", "total_rows")
    )


def _has_event_key():
    return F.col("datetime_text").isNotNull() & F.col("coordinates").isNotNull()
