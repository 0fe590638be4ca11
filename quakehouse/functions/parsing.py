"""Parse feed strings into typed values, returning null for invalid input.

Spark's casts are too permissive: they accept ``5f`` and ``NaN`` as numbers and fill in today's
date for ``06:00:00``. Every cast is therefore guarded by a regex.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, decimal point, exponent and surrounding whitespace.
NUMBER_PATTERN = (
    r"\A[ \t\r\n]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t\r\n]*+\z"
)

# An ISO 8601 date, and a full timestamp with UTC offset. Year 0000 is not a valid calendar year.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = rf"\A{DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)\z"

DEPTH_UNIT = " km"
KEY_LENGTH = 16


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double."""
    value = text.try_cast("double")
    return F.when((F.abs(value) < math.inf) & text.rlike(NUMBER_PATTERN), value)


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a full date, time and UTC offset."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp"))


def parse_depth(text: Column) -> Column:
    """Parse a depth such as ``24 km`` in kilometres. The unit is case- and whitespace-sensitive."""
    return parse_number(F.replace(text, F.lit(DEPTH_UNIT)))


def parse_latitude(coordinates: Column) -> Column:
    """Parse the first comma-separated coordinate without validating its range."""
    return parse_number(F.substring_index(coordinates, ",", 1))


def parse_longitude(coordinates: Column) -> Column:
    """Parse the second comma-separated coordinate without validating its range."""
    first_two = F.substring_index(F.concat(coordinates, F.lit(",")), ",", 2)
    return parse_number(F.substring_index(first_two, ",", -1))


def event_identity(time_text: Column | str, coordinates: Column | str) -> Column:
    """Build an event's natural key from its unmodified time and coordinate strings."""
    return F.concat(time_text, coordinates)


def event_key(natural_key: Column | str, length: int = KEY_LENGTH) -> Column:
    """Build a stable surrogate key from the leading hex digits of the natural key's SHA-256."""
    return F.substring(F.sha2(natural_key, 256), 1, length)


def has_required_fields(
    time_text: Column, coordinates: Column, magnitude_text: Column
) -> Column:
    """Check the raw table's requirements: non-null coordinates, parseable time and magnitude."""
    return (
        coordinates.isNotNull()
        & parse_number(magnitude_text).isNotNull()
        & parse_time(time_text).isNotNull()
    )
