"""Fact layer: the table queried by dashboards and analytics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.classes import is_high, is_major
from quakehouse.functions.times import hour_start, local_date
from quakehouse.models.staging import to_staging


def to_fact(staging: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Build fact rows from staging, adding the date and hour in ``time_zone`` and severity flags."""
    return staging.select(
        "event_id",
        "event_datetime",
        local_date("event_datetime", time_zone).alias("event_date"),
        hour_start("event_datetime", time_zone).alias("event_hour"),
        "coordinates",
        "latitude",
        "longitude",
        "magnitude",
        "magnitude_category",
        is_high(F.col("magnitude")).alias("is_high_magnitude"),
        is_major(F.col("magnitude")).alias("is_major_earthquake"),
        "depth_km",
        "depth_category",
        "wilayah",
        "dirasakan",
        "magnitude_valid",
        "depth_valid",
        "ingestion_time",
        "ingestion_date",
        "source_file",
    )


def fact_from_raw(raw: DataFrame) -> DataFrame:
    """Build fact rows from a raw table as one lazy projection, so unused columns are pruned."""
    return to_fact(to_staging(raw))
