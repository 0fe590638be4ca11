"""Staging layer: raw events with parsed coordinates, categories and validity flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.functions import classes
from quakehouse.functions.geo import has_valid_coordinates
from quakehouse.functions.parsing import parse_latitude, parse_longitude
from quakehouse.operators.reuse import with_pushdown_barrier
from quakehouse.schemas import RAW_COLUMNS


def to_staging(raw: DataFrame) -> DataFrame:
    """Build one staging row per raw row. Out-of-range values are flagged, never dropped."""
    magnitude = F.col("magnitude")
    depth = F.col("depth_km")
    coordinates = F.col("coordinates")
    return (
        raw.select(*RAW_COLUMNS)
        .withColumnRenamed("datetime", "event_datetime")
        .withColumns(
            {
                "latitude": parse_latitude(coordinates),
                "longitude": parse_longitude(coordinates),
                "magnitude_category": classes.magnitude_category(magnitude),
                "depth_category": classes.depth_category(depth),
                "magnitude_valid": classes.magnitude_valid(magnitude),
                "depth_valid": classes.depth_valid(depth),
            }
        )
    )


def filter_valid_locations(events: DataFrame) -> DataFrame:
    """Keep staging or fact rows with a valid latitude and longitude."""
    coordinate_cols = {name: F.col(name) for name in ("latitude", "longitude")}
    return with_pushdown_barrier(events, **coordinate_cols).where(
        has_valid_coordinates()
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep events with both valid coordinates and a valid magnitude."""
    return filter_valid_locations(events.where("magnitude_valid"))
