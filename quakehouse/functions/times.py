"""Timestamp arithmetic in epoch microseconds, so results do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Create a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def instant(moment: datetime | None = None) -> Column:
    """Create a timestamp literal, defaulting to now. Naive datetimes are treated as UTC."""
    moment = moment or datetime.now(UTC)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit((moment - _EPOCH) // timedelta(microseconds=1)))


def period_index(time: Column | str, length: int) -> Column:
    """Return a timestamp's period index, in periods of ``length`` microseconds since the epoch."""
    micros = F.unix_micros(time)
    return F.call_function("div", micros - F.pmod(micros, F.lit(length)), F.lit(length))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return F.substring_index(utc_date(time).cast("string"), "-", 2)


def local_date(time: Column | str, time_zone: str) -> Column:
    """Return the date of a timestamp in the given time zone."""
    return utc_date(_to_local_time(time, time_zone))


def local_hour(time: Column | str, time_zone: str) -> Column:
    """Return the hour of the day (0 to 23) in the given time zone."""
    return F.pmod(period_index(_to_local_time(time, time_zone), HOUR), F.lit(24)).cast(
        "int"
    )


def hour_start(time: Column | str, time_zone: str = "UTC") -> Column:
    """Truncate a timestamp to the start of the hour in the given time zone."""
    micros_into_hour = F.pmod(
        F.unix_micros(_to_local_time(time, time_zone)), F.lit(HOUR)
    )
    return F.timestamp_micros(F.unix_micros(time) - micros_into_hour)


def add_micros(time: Column | str, micros: int) -> Column:
    """Add elapsed microseconds to a timestamp, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(time) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed microseconds, negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours, negative if ``end`` precedes ``start``."""
    return micros_between(start, end) / HOUR


def _to_local_time(time: Column | str, time_zone: str) -> Column | str:
    return time if time_zone == "UTC" else F.from_utc_timestamp(time, time_zone)
