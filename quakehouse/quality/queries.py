"""Data quality assertions and profiles run against a dataset's tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quakehouse.models.queries import REPORT_CLOCK, fact_events, staging_events
from quakehouse.models.raw import RECORD_KEY, normalize
from quakehouse.quality import assertions, keys, profiles
from quakehouse.quality.rules import evaluate_rules
from quakehouse.sources.dataset import Dataset

REQUIRED_TEXT_COLUMNS = ("datetime_text", "coordinates", "magnitude_text", "kedalaman")

# Values expected in normal operation. Anything else should be investigated.
ACCEPTED_MAGNITUDE_CLASSES = ("micro", "minor", "light", "moderate", "strong")
ACCEPTED_DEPTH_CLASSES = ("shallow", "intermediate")
ACCEPTED_HTTP_STATUSES = (200,)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event keys in the archive, before any deduplication."""
    normalized_df = normalize(Dataset(spark, data_dir).feed_records())
    return assertions.unique("event_id").offenders(normalized_df)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the archive's required columns, with the key of each affected record."""
    df = Dataset(spark, data_dir).feed_records()
    metadata_columns = ["feed_id", "ingestion_time"]
    nulls_df = assertions.find_null_cells(
        df, REQUIRED_TEXT_COLUMNS, [*RECORD_KEY, *metadata_columns]
    )
    return nulls_df.select(*RECORD_KEY, "column_name", *metadata_columns)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find magnitude classes, depth classes and HTTP statuses outside the accepted values."""
    staging_df = staging_events(spark, data_dir)
    polls_df = Dataset(spark, data_dir).feed_polls()
    return (
        assertions.find_unaccepted_values(
            staging_df, "magnitude_category", ACCEPTED_MAGNITUDE_CLASSES
        )
        .union(
            assertions.find_unaccepted_values(
                staging_df, "depth_category", ACCEPTED_DEPTH_CLASSES
            )
        )
        .union(
            assertions.find_unaccepted_values(
                polls_df, "http_status", ACCEPTED_HTTP_STATUSES
            )
        )
    )


def check_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events outside the monitored area."""
    violations_df = assertions.bounding_box().offenders(staging_events(spark, data_dir))
    return violations_df.select("event_id", "latitude", "longitude")


def check_positive_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with a zero or negative magnitude."""
    violations_df = assertions.positive("magnitude").offenders(
        staging_events(spark, data_dir)
    )
    return violations_df.select("event_id", "magnitude")


def check_no_future_events(
    spark: SparkSession, data_dir: str, clock: datetime | None = REPORT_CLOCK
) -> DataFrame:
    """Find events timestamped more than an hour after ``clock``."""
    df = assertions.no_future("event_datetime", clock).offenders(
        staging_events(spark, data_dir)
    )
    return df.select("event_id", "event_datetime")


def check_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the user-defined rules on the fact table and return their outcomes."""
    return evaluate_rules(
        fact_events(spark, data_dir), Dataset(spark, data_dir).check_rules()
    )


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records and fields that make live ingestion reject a poll."""
    return profiles.find_field_violations(Dataset(spark, data_dir).feed_polls())


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types sent by the feeds to detect schema drift."""
    return profiles.profile_field_drift(Dataset(spark, data_dir).feed_polls())


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of unparseable values in the archive."""
    return profiles.profile_unparsed_formats(Dataset(spark, data_dir).feed_records())


def event_key_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the keys of differently formatted records of one earthquake to their canonical key."""
    return keys.key_aliases(staging_events(spark, data_dir))


def event_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions at shorter key lengths to help choose a safe length."""
    return keys.count_key_collisions(Dataset(spark, data_dir).feed_records())
