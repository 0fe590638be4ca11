"""Health status expressions. Thresholds are exclusive, and null metrics do not trigger warnings."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakehouse.functions.times import hours_between

OK, WARNING, FAILED = STATUSES = ("OK", "WARNING", "FAILED")


@dataclass(frozen=True)
class FreshnessThresholds:
    """Warning and failure thresholds in hours of lag. Use columns for per-row thresholds."""

    warn_hours: float | Column = 2.0
    fail_hours: float | Column = 12.0


DEFAULT_FRESHNESS_THRESHOLDS = FreshnessThresholds()


def freshness_lag(latest_event: Column | str, clock: Column | str) -> Column:
    """Return hours since the latest event, rounded to the two decimals used for status checks."""
    return F.round(hours_between(latest_event, clock), 2)


def freshness_status(
    lag_hours: Column, thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS
) -> Column:
    """Return ``OK``, ``WARNING`` or ``FAILED`` based on the age of the latest event."""
    return (
        F.when(lag_hours > thresholds.fail_hours, FAILED)
        .when(lag_hours > thresholds.warn_hours, WARNING)
        .otherwise(OK)
    )


def warn_on_any(*counts: Column) -> Column:
    """Return ``WARNING`` if any count is positive, otherwise ``OK``."""
    return F.when(reduce(or_, [count > 0 for count in counts]), WARNING).otherwise(OK)


def worst_status(*statuses: Column) -> Column:
    """Return the most severe of the given statuses."""
    return (
        F.when(F.lit(FAILED).isin(*statuses), FAILED)
        .when(F.lit(WARNING).isin(*statuses), WARNING)
        .otherwise(OK)
    )


def source_freshness_status(
    lag_hours: Column, thresholds: FreshnessThresholds = DEFAULT_FRESHNESS_THRESHOLDS
) -> Column:
    """Map source lag to ``pass``, ``warn`` or ``error``. Null (no data received) is an error."""
    return (
        F.when(lag_hours.isNull() | (lag_hours > thresholds.fail_hours), "error")
        .when(lag_hours > thresholds.warn_hours, "warn")
        .otherwise("pass")
    )
