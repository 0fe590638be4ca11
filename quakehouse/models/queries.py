"""Queries that compute the warehouse layers directly from a dataset's tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quakehouse.functions.status import (
    DEFAULT_FRESHNESS_THRESHOLDS,
    FreshnessThresholds,
)
from quakehouse.functions.times import utc
from quakehouse.models import history, raw, summary
from quakehouse.models.fact import fact_from_raw
from quakehouse.models.staging import to_staging
from quakehouse.operators.reuse import create_scratch_folder
from quakehouse.sources import extracts
from quakehouse.sources.dataset import Dataset
from quakehouse.sources.table import Table

# Default to a fixed reference time instead of the current time so that reports are reproducible.
REPORT_CLOCK = utc(2025, 6, 29, 3)
GATE_CLOCKS = (REPORT_CLOCK, utc(2025, 6, 29, 12), utc(2025, 6, 30))
AS_OF = utc(2025, 6, 24)


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert accepted archive records to typed raw rows and quarantine the rest."""
    quarantine_table = Table(spark, create_scratch_folder(spark, "skipped"))
    return extracts.extract_from_archive(
        Dataset(spark, data_dir).feed_records(), quarantine_table
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived records that fail validation, with their rejection reasons."""
    return raw.rejected(Dataset(spark, data_dir).feed_records())


def latest_per_key(
    spark: SparkSession, data_dir: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Return the latest version of each event ingested at or before ``as_of``."""
    return raw.get_latest_events(Dataset(spark, data_dir).feed_records(), as_of=as_of)


def staging_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events with parsed coordinates, categories and validity flags."""
    return to_staging(Dataset(spark, data_dir).raw_events())


def fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the raw events without materializing any layer."""
    return fact_from_raw(Dataset(spark, data_dir).raw_events())


def quality_summary(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Write and return the catalog's one-row quality summary, overwriting any previous one."""
    summary_table = Table(spark, create_scratch_folder(spark, "summary"))
    summary_table.replace(summary.to_summary(fact_events(spark, data_dir), clock))
    return summary_table.read()


def sla_gate(
    spark: SparkSession, data_dir: str, clocks: Sequence[datetime] = GATE_CLOCKS
) -> DataFrame:
    """Report the status, and whether a run would pass, at each reference time in ``clocks``."""
    return summary.build_status_report(
        summary.summarize_at_times(fact_events(spark, data_dir), clocks)
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    clock: datetime | None = REPORT_CLOCK,
    thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS,
) -> DataFrame:
    """Report the time since the raw table's last ingestion, relative to ``clock``."""
    return summary.compute_ingestion_freshness(
        Dataset(spark, data_dir).raw_events(), clock, thresholds
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each event's magnitude and depth, with its validity period."""
    return history.build_version_history(Dataset(spark, data_dir).feed_records())


def classify_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often revisions move events between magnitude categories."""
    return history.count_class_transitions(Dataset(spark, data_dir).feed_records())
