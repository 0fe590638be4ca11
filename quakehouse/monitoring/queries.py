"""Monitoring reports on a dataset's tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quakehouse.functions.times import utc
from quakehouse.models.queries import fact_events
from quakehouse.monitoring import audits, feeds, gate, lineage, polling, sketches
from quakehouse.sources.dataset import Dataset

FEED_CLOCK = utc(2025, 7, 1)


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily availability as poll counts by outcome."""
    return polling.count_daily_outcomes(Dataset(spark, data_dir).feed_polls())


def ingest_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each hour had any usable polls, overall and per feed."""
    return gate.evaluate_hourly_polls(Dataset(spark, data_dir).feed_polls())


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored event matches its snapshot and is recoverable in a rebuild."""
    dataset = Dataset(spark, data_dir)
    return lineage.audit_lineage(dataset.raw_events(), dataset.snapshot_files())


def poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling outages, during which events may have expired from a feed before ingestion."""
    return polling.find_outages(Dataset(spark, data_dir).feed_polls())


def snapshot_overwrite_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that a rebuild would lose because later polls overwrote the daily snapshot."""
    return polling.find_overwritten_events(Dataset(spark, data_dir).feed_polls())


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days per feed that a rebuild cannot recover because no snapshot is loadable."""
    return polling.find_unrecoverable_days(Dataset(spark, data_dir).snapshot_files())


def configurable_status(
    spark: SparkSession, data_dir: str, clock: datetime | None = FEED_CLOCK
) -> DataFrame:
    """Report each registered feed's health against its own freshness thresholds."""
    dataset = Dataset(spark, data_dir)
    return feeds.compute_feed_status(
        dataset.feed_sources(), dataset.feed_records(), clock
    )


def sla_breach_episodes(
    spark: SparkSession, data_dir: str, clock: datetime | None = FEED_CLOCK
) -> DataFrame:
    """Find the periods in which a feed breached the freshness SLA."""
    return feeds.find_breach_episodes(Dataset(spark, data_dir).feed_records(), clock)


def daily_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all delivered records by load outcome, per feed and day."""
    return feeds.summarize_daily_loads(Dataset(spark, data_dir).feed_records())


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's event delivery latency."""
    return feeds.compute_arrival_delays(Dataset(spark, data_dir).feed_records())


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each feed's magnitudes deviate from the cross-feed median."""
    return feeds.compute_magnitude_agreement(Dataset(spark, data_dir).feed_records())


def feed_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's first and exclusive deliveries to show which feeds are worth polling."""
    return feeds.compute_feed_contributions(Dataset(spark, data_dir).feed_records())


def health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the health summary for every past model run, since only the latest is stored."""
    dataset = Dataset(spark, data_dir)
    return audits.compute_health_by_run(dataset.feed_records(), dataset.model_runs())


def fact_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where the append-only fact table differs from a full rebuild after all past runs."""
    dataset = Dataset(spark, data_dir)
    return audits.find_fact_drift(dataset.feed_records(), dataset.model_runs())


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events delivered per day, per trailing week and to date."""
    return sketches.estimate_distinct_events_by_day(
        Dataset(spark, data_dir).feed_records()
    )


def approx_catalog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate magnitude and depth quantiles to detect distribution drift in the feeds."""
    return sketches.estimate_monthly_quantiles(fact_events(spark, data_dir))


def approx_stuck_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that feeds redeliver so often that they dominate the load."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).feed_records())
