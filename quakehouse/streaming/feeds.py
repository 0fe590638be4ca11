"""Streaming jobs that monitor each feed's late events, data quality and freshness."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.classes import depth_valid, magnitude_valid
from quakehouse.functions.status import (
    DEFAULT_FRESHNESS_THRESHOLDS,
    FreshnessThresholds,
    source_freshness_status,
    warn_on_any,
)
from quakehouse.functions.times import hours_between, instant
from quakehouse.models.raw import LOAD_ORDER, normalize, with_typed_values
from quakehouse.operators import reuse
from quakehouse.operators.joins import lookup_join, salted_join
from quakehouse.operators.ordering import OrderedGroups, max_before
from quakehouse.sources.polls import is_valid_response, with_records
from quakehouse.sources.table import Table
from quakehouse.streaming.landing import process_available_batches, process_new_records

log = logging.getLogger(__name__)


def divert_late_events(records: DataFrame, folder: str) -> Table:
    """Append events at or before their feed's event-time high-water mark to a side table.

    Each feed's records should land in ``ingestion_time`` order. If an event's first record lands
    after one from the same feed with an equal or later ingestion time, it can no longer be checked
    for lateness and is written to ``out_of_order``.
    """
    spark = records.sparkSession
    late_table = Table(spark, f"{folder}/late_events", "arrived_at")
    out_of_order_table = Table(spark, f"{folder}/out_of_order", "arrived_at")
    arrivals_table = Table(spark, f"{folder}/first_arrivals", "event_datetime")
    watermark_table = Table(spark, f"{folder}/feed_marks")
    keys = ["feed_id", "event_id", "event_datetime"]

    def find_new_arrivals(batch_df: DataFrame) -> DataFrame:
        earliest_df = batch_df.groupBy(*keys).agg(
            F.min("ingestion_time").alias("arrived_at")
        )
        arrivals_table.create_if_missing(earliest_df.schema)
        existing_df = arrivals_table.read_days(
            arrivals_table.days_of(batch_df)
        ).withColumnRenamed("arrived_at", "known_at")
        new_df = earliest_df.join(existing_df, keys, "left").where(
            "known_at IS NULL OR arrived_at < known_at"
        )
        last_arrival_df = watermark_table.read().select(
            "feed_id", F.col("arrived_at").alias("reached")
        )
        in_order = F.expr("reached IS NULL OR arrived_at > reached").alias("in_order")
        return lookup_join(new_df, last_arrival_df, ["feed_id"], "event_id").select(
            *earliest_df.columns, in_order
        )

    def route_arrivals(arrivals: reuse.MaterializedStep, batch_id: int) -> None:
        if count := arrivals.totals["unordered"]:
            log.warning(
                "%d arrivals landed out of order, see %s",
                count,
                out_of_order_table.location,
            )
            out_of_order_table.append(
                arrivals.rows.where("NOT in_order").drop("in_order"), batch_id
            )
        in_order_df = arrivals.rows.where("in_order").drop("in_order")
        watermarks_df = watermark_table.read().union(
            in_order_df.groupBy("feed_id", "arrived_at").agg(F.max("event_datetime"))
        )
        # Watermarks sort after events with the same arrival time, so they apply only to later ones.
        timeline = OrderedGroups.of(
            in_order_df.unionByName(watermarks_df, allowMissingColumns=True),
            keys=["feed_id"],
            order=["arrived_at", "newest", "event_id"],
        ).measure(high_water_mark=max_before(F.col("newest")))
        late_df = timeline.rows.where(
            F.col("event_datetime") <= F.col("high_water_mark")
        )
        late_table.append(late_df.drop("newest"), batch_id)
        max_exprs = [F.max(name).alias(name) for name in ("arrived_at", "newest")]
        watermark_table.replace(
            watermarks_df.groupBy("feed_id").agg(*max_exprs), batch_id=batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark_table.create_if_missing(
            "feed_id BIGINT, arrived_at TIMESTAMP, newest TIMESTAMP"
        )
        arrivals = reuse.store(
            find_new_arrivals(batch_df), unordered=F.count_if(~F.col("in_order"))
        )
        # A retried batch must not be compared against watermarks it has already advanced.
        if watermark_table.last_batch() != batch_id:
            route_arrivals(arrivals, batch_id)
        arrivals_table.upsert(arrivals.rows.drop("in_order"), keys, batch_id)

    accepted_df = normalize(records).withColumnRenamed("datetime", "event_datetime")
    process_available_batches(
        accepted_df.select(*keys, "ingestion_time"), folder, process_batch
    )
    return late_table


def track_sliding_quality(
    records: DataFrame, folder: str, length: str = "12 hours", slide: str = "6 hours"
) -> Table:
    """Maintain rejected and invalid record counts per feed and sliding ingestion-time window.

    Windows never close. Each batch adds to the existing counts in the affected day partitions.
    """
    table = Table(records.sparkSession, f"{folder}/sliding_quality", "window_start")
    is_accepted = F.col("accepted")
    keys = ["feed_id", "window_start"]
    error_flags = {
        "rejected": ~is_accepted,
        "invalid_magnitude_count": is_accepted & ~magnitude_valid(F.col("magnitude")),
        "invalid_depth_count": is_accepted & ~depth_valid(F.col("depth_km")),
    }
    status = warn_on_any(F.col("invalid_magnitude_count"), F.col("invalid_depth_count"))
    flagged_df = (
        with_typed_values(records)
        .withColumns(error_flags)
        .select(*LOAD_ORDER, "feed_id", *error_flags)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            batch_df.groupBy("feed_id", F.window("ingestion_time", length, slide))
            .agg(
                F.count("*").alias("records"),
                *[F.count_if(name).alias(name) for name in error_flags],
            )
            .select(
                "feed_id",
                F.col("window.start").alias("window_start"),
                "records",
                *error_flags,
            )
            .withColumn("quality_status", status)
        )
        table.create_if_missing(counts_df.schema)
        days = table.days_of(counts_df)
        sum_exprs = [F.sum(name).alias(name) for name in ("records", *error_flags)]
        merged_df = (
            table.read_days(days).union(counts_df).groupBy(*keys).agg(*sum_exprs)
        )
        table.replace_days(
            days, merged_df.withColumn("quality_status", status), batch_id
        )

    process_new_records(flagged_df, folder, process_batch)
    return table


def track_feed_freshness(
    polls: DataFrame,
    folder: str,
    sources: DataFrame,
    clock: datetime | None = None,
    limits: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> Table:
    """Maintain each feed's last successful poll time and freshness, regardless of arrival order.

    Polls before a feed's last successful one cannot affect the result, so they are pruned.
    The table is refreshed even without new data, because that is when feeds become stale.
    """
    spark = polls.sparkSession
    polls_table = Table(spark, f"{folder}/recent_polls")
    freshness_table = Table(spark, f"{folder}/feed_freshness")
    flagged_df = with_records(polls).select(
        "feed_id", "poll_id", "polled_at", is_valid_response().alias("good")
    )
    polls_table.create_if_missing(
        flagged_df.schema.toDDL() + ", last_good_at TIMESTAMP"
    )
    last_good_at = F.col("last_good_at")

    def update_freshness() -> None:
        is_after_last_success = last_good_at.isNull() | (
            F.col("polled_at") > last_good_at
        )
        by_feed = polls_table.read().groupBy("feed_id", "last_good_at")
        poll_stats_df = by_feed.agg(F.count_if(is_after_last_success).alias("bad"))
        registered_df = sources.select("feed_id", F.lit(True).alias("registered"))
        freshness_table.replace(
            registered_df.join(poll_stats_df, "feed_id", "full").select(
                "feed_id",
                F.col("registered").isNotNull().alias("registered"),
                "last_good_at",
                F.coalesce("bad", F.lit(0)).alias("bad_polls_since"),
                source_freshness_status(
                    hours_between(last_good_at, instant(clock)), limits
                ).alias("status"),
            )
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        combined_df = polls_table.read().drop("last_good_at").union(batch_df)
        last_success_df = (
            combined_df.where("good")
            .groupBy("feed_id")
            .agg(F.max("polled_at").alias("last_good_at"))
        )
        joined_df = salted_join(
            combined_df, last_success_df, ["feed_id"], spread_by="poll_id", how="left"
        )
        should_retain = last_good_at.isNull() | (F.col("polled_at") >= last_good_at)
        polls_table.replace(joined_df.where(should_retain).distinct())
        update_freshness()

    if not process_available_batches(flagged_df, folder, process_batch):
        update_freshness()
    return freshness_table
