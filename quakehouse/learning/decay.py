"""Omori's law: ``t`` days after a mainshock, aftershocks occur at a rate of ``(t + c) ** -p``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.analytics.aftershocks import AFTERSHOCK_WINDOW, aggregate_aftershocks
from quakehouse.functions.times import DAY

OFFSET_DAYS = 0.05
EXPONENT_RANGE = (0.01, 3.0)

# Enough bisection iterations to reach double precision.
_BISECTIONS = 60


def decay_exponents(events: DataFrame, min_aftershocks: int = 5) -> DataFrame:
    """Estimate ``p`` by maximum likelihood for each major earthquake with enough aftershocks.

    The likelihood depends on the delays only through the mean of ``log(t + c)``, so a sequence of
    any length can be aggregated with a simple average.
    """
    log_delay = F.log1p(F.col("delay") / DAY / OFFSET_DAYS)
    sequences = aggregate_aftershocks(
        events,
        F.sum("events").alias("aftershocks"),
        (F.sum(F.col("events") * log_delay) / F.sum("events")).alias("mean_log_delay"),
    )
    return sequences.where(F.col("aftershocks") >= min_aftershocks).select(
        "event_id",
        "aftershocks",
        _solve_exponent(F.col("mean_log_delay")).alias("decay_exponent"),
    )


def _expected_log_delay(exponent: Column) -> Column:
    """Return the mean of ``log(1 + t / c)`` under Omori's law, which decreases as ``p`` grows."""
    log_span = math.log1p(AFTERSHOCK_WINDOW.latest / DAY / OFFSET_DAYS)
    scaled_exponent = (1 - exponent) * log_span
    # The closed form is 0/0 at p = 1, so use its series expansion near that point.
    mean_fraction = F.when(
        F.abs(scaled_exponent) < 1e-3, 0.5 + scaled_exponent / 12
    ).otherwise(-1 / F.expm1(-scaled_exponent) - 1 / scaled_exponent)
    return log_span * mean_fraction


def _solve_exponent(observed_mean: Column) -> Column:
    """Find the exponent matching the observed mean by bisection, clamped to ``EXPONENT_RANGE``."""
    lower_bound, upper_bound = EXPONENT_RANGE
    steps = [(upper_bound - lower_bound) / 2**n for n in range(1, _BISECTIONS + 1)]

    def apply_bisection_step(exponent: Column, step: Column) -> Column:
        is_too_low = _expected_log_delay(exponent + step) >= observed_mean
        return F.when(is_too_low, exponent + step).otherwise(exponent)

    return F.when(
        _expected_log_delay(F.lit(upper_bound)) >= observed_mean, upper_bound
    ).otherwise(F.aggregate(F.lit(steps), F.lit(lower_bound), apply_bisection_step))
