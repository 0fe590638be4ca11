"""Helpers for building small test inputs."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quakehouse import schemas
from quakehouse.functions.times import utc
from quakehouse.models.fact import fact_from_raw
from quakehouse.operators.frames import create_local_df

NOON = utc(2026, 4, 1, 12)


def record(name: str, time: datetime = NOON, magnitude="5.0", **fields) -> dict:
    """Build a feed record with ``name`` as its region.

    The first character of ``name`` determines the coordinates, which are part of the event key.
    """
    return {
        "DateTime": time.isoformat(),
        "Coordinates": f"-7.{ord(name[0])},110.3",
        "Magnitude": magnitude,
        "Kedalaman": "15 km",
        "Wilayah": name,
        **fields,
    }


def make_poll(
    poll_id: int, time: datetime, *records: dict, feed_id: int = 1, status: int = 200
) -> tuple:
    body = json.dumps({"Infogempa": {"gempa": records}})
    return poll_id, feed_id, time, "https://feed.invalid", status, body


def polls(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, schemas.FEED_POLLS)


def make_raw_row(
    event_id: str,
    time: datetime = NOON,
    magnitude: float = 5.0,
    depth: float | None = 15.0,
    at: str = "-7.5,110.3",
) -> tuple:
    return event_id, time, at, magnitude, depth, "", "", time, time.date(), "made up"


def fact(spark: SparkSession, *rows: tuple) -> DataFrame:
    return fact_from_raw(create_local_df(spark, rows, schemas.RAW_EVENTS))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps in UTC."""
    return sorted((tuple(row.values()) for row in df.toArrow().to_pylist()), key=repr)


def magnitudes(df: DataFrame) -> dict[str, float]:
    """Return magnitudes keyed by event name (``wilayah``), asserting that names are unique."""
    pairs = df.select("wilayah", "magnitude").collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)
