"""Magnitude and depth classification and validation for any numeric column."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category labels in ascending order, and the boundaries between them.
MAGNITUDE_CLASSES = ("micro", "minor", "light", "moderate", "strong", "major", "great")
MAGNITUDE_LIMITS = (3.0, 4.0, 5.0, 6.0, 7.0, 8.0)
DEPTH_CLASSES = ("shallow", "intermediate", "deep")
DEPTH_LIMITS_KM = (70.0, 300.0)

HIGH_MAGNITUDE = 6.0
MAJOR_MAGNITUDE = 7.0
VALID_MAGNITUDES = (0.0, 10.0)


def bucketize(
    value: Column, labels: Sequence[str], upper_bounds: Sequence[float]
) -> Column:
    """Label a value by exclusive upper bounds. Nulls and unmatched values get the last label."""
    bucket = F.when(value < upper_bounds[0], labels[0])
    for label, upper_bound in zip(labels[1:], upper_bounds[1:]):
        bucket = bucket.when(value < upper_bound, label)
    return bucket.otherwise(labels[-1])


def magnitude_category(magnitude: Column) -> Column:
    """Classify a magnitude from ``micro`` to ``great``, even if it is invalid."""
    return bucketize(magnitude, MAGNITUDE_CLASSES, MAGNITUDE_LIMITS)


def depth_category(depth_km: Column) -> Column:
    """Classify a depth as ``shallow``, ``intermediate`` or ``deep``. Null maps to ``deep``."""
    return bucketize(depth_km, DEPTH_CLASSES, DEPTH_LIMITS_KM)


def magnitude_valid(magnitude: Column) -> Column:
    """Check whether the magnitude is physically possible."""
    return magnitude.between(*VALID_MAGNITUDES)


def depth_valid(depth_km: Column) -> Column:
    """Check whether the depth is positive (below the surface). Return null for a null depth."""
    return depth_km > 0


def is_valid_depth(depth_km: Column) -> Column:
    """Check whether the depth is usable: non-null, positive and finite. Never returns null."""
    return depth_km.isNotNull() & depth_valid(depth_km) & (depth_km < math.inf)


def is_high(magnitude: Column) -> Column:
    """Check whether the magnitude category is ``strong`` or above."""
    return magnitude >= HIGH_MAGNITUDE


def is_major(magnitude: Column) -> Column:
    """Check whether the magnitude category is ``major`` or above."""
    return magnitude >= MAJOR_MAGNITUDE
