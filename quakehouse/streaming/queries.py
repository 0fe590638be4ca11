"""Queries that replay a dataset through each streaming job in batches and return the output."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.functions.times import utc
from quakehouse.plans.warehouse import Warehouse
from quakehouse.sources.dataset import Dataset
from quakehouse.sources.table import Table
from quakehouse.streaming import events, feeds, seismicity
from quakehouse.streaming.ingest import ingest_stream
from quakehouse.streaming.landing import replay_as_stream

BOARD_CLOCK = utc(2025, 7, 1, 1, 15)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream polls into an empty warehouse in time order and return the staging table."""

    def run_ingest(stream_df: DataFrame, folder: str) -> Table:
        warehouse = Warehouse(spark, f"{folder}/warehouse")
        ingest_stream(warehouse, stream_df, f"{folder}/snapshots")
        return warehouse.staging

    return replay_as_stream(
        Dataset(spark, data_dir).feed_polls(), F.unix_micros("polled_at"), run_ingest
    ).read()


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each event after replaying deliveries out of order."""
    records = Dataset(spark, data_dir).feed_records()
    return replay_as_stream(
        records, F.hash("delivery_id"), events.track_latest_state
    ).read()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hour and magnitude category, accounting for late events and revisions."""
    records = Dataset(spark, data_dir).feed_records()
    return replay_as_stream(
        records, F.col("delivery_id"), events.track_hourly_counts
    ).read()


def stream_major_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each event that any feed reported as major."""
    records = Dataset(spark, data_dir).feed_records()
    return replay_as_stream(
        records, F.unix_micros("ingestion_time"), events.raise_major_alerts
    ).read()


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that were at or before their feed's high-water mark on arrival."""
    records = Dataset(spark, data_dir).feed_records()
    return replay_as_stream(
        records, F.unix_micros("ingestion_time"), feeds.divert_late_events
    ).read()


def stream_sliding_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics per feed, using sliding windows so that warnings can clear."""
    records = Dataset(spark, data_dir).feed_records()
    return replay_as_stream(
        records, F.col("delivery_id"), feeds.track_sliding_quality
    ).read()


def stream_feed_freshness(
    spark: SparkSession, data_dir: str, clock: datetime | None = BOARD_CLOCK
) -> DataFrame:
    """Return each feed's last successful poll time and freshness, including feeds with no polls."""
    dataset = Dataset(spark, data_dir)
    job = partial(
        feeds.track_feed_freshness, sources=dataset.feed_sources(), clock=clock
    )
    return replay_as_stream(dataset.feed_polls(), F.col("poll_id"), job).read()


def stream_swarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earthquake swarms: sessions of continuous activity within a small area."""
    raw_df = Dataset(spark, data_dir).raw_events()
    sessions_table = replay_as_stream(
        raw_df, F.unix_micros("ingestion_time"), seismicity.track_sessions
    )
    return seismicity.filter_swarms(sessions_table.read())


def stream_aftershock_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return major earthquakes paired with the sizeable events that followed nearby."""
    raw_df = Dataset(spark, data_dir).raw_events()
    return replay_as_stream(
        raw_df, F.unix_micros("ingestion_time"), seismicity.watch_aftershocks
    ).read()
