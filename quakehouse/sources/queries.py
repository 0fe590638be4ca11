"""Reports on the polls and snapshots of a dataset. Writes go to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.operators.reuse import create_scratch_folder
from quakehouse.sources import archives, extracts, polls, snapshots
from quakehouse.sources.dataset import Dataset
from quakehouse.sources.table import Table


def feed_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from valid polls and report the failed or broken ones."""
    error_table = Table(spark, create_scratch_folder(spark, "skipped"))
    return extracts.extract_from_polls(
        Dataset(spark, data_dir).feed_polls(), error_table
    )


def problem_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that failed, were broken or would be refused by the live load."""
    return polls.poll_problems(
        polls.with_outcome(Dataset(spark, data_dir).feed_polls())
    )


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest valid poll per feed and day as a snapshot, and read the folder back."""
    folder = create_scratch_folder(spark, "snapshots")
    snapshots.write_snapshots(
        polls.with_records(Dataset(spark, data_dir).feed_polls()), folder
    )
    return snapshots.parse_envelopes(snapshots.read_folder(spark, folder)).select(
        F.regexp_extract("file_path", "/feed_id=([^/]+)/", 1)
        .cast("bigint")
        .alias("feed_id"),
        "ingestion_date",
        "ingestion_time",
        "source_url",
        "record_count",
        F.transform("records", lambda record: record["DateTime"]).alias(
            "datetime_texts"
        ),
    )


def snapshot_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat archive to an append-only envelope history, and read it back."""
    dataset = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "history")
    envelopes = archives.pack_envelopes(dataset.feed_records(), dataset.feed_sources())
    archives.append_history(envelopes, folder)
    return archives.read_history(spark, folder).select(
        "delivery_id",
        "feed_id",
        "ingestion_time",
        "ingestion_date",
        "source_url",
        "record_count",
        F.col("records.Magnitude").alias("magnitude_texts"),
    )


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from readable snapshots and report the unreadable ones."""
    error_table = Table(spark, create_scratch_folder(spark, "skipped"))
    return extracts.extract_from_snapshots(
        Dataset(spark, data_dir).snapshot_files(), error_table
    )


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the snapshot folder with its record counts and validation state."""
    return snapshots.manifest(Dataset(spark, data_dir).snapshot_files())


def snapshot_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshots into a Parquet archive and return its totals per date."""
    archive = archives.SnapshotArchive(spark, create_scratch_folder(spark, "archive"))
    archive.compact(Dataset(spark, data_dir).snapshot_files())
    return archive.totals_by_date()
