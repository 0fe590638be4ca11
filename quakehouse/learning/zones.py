"""Cluster epicenters into compact source zones using k-means with Euclidean distance in degrees."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.geo import MONITORED_AREA, Area, grid_cell
from quakehouse.operators.reuse import materialize

Center = tuple[float, float]

# The fit has converged when every center is within this many degrees of its cluster's mean.
TOLERANCE = 0.01

_POSITION = ("latitude", "longitude")
_SEED_CELLS_PER_DEGREE = 2
_SEED_STARTS = 20
_SEED_STEPS = 25


def zone_events(
    events: DataFrame, zones: int = 12, area: Area = MONITORED_AREA
) -> DataFrame:
    """Assign each event in ``area`` to a zone, using fewer only if distinct positions are too few."""
    epicenters = materialize(events.select("event_id", *_POSITION)).where(
        area.contains()
    )
    centers = fit_centers(epicenters, zones) or [(0.0, 0.0)]
    return _assign_nearest_center(epicenters, centers).select(
        "event_id",
        "zone_no",
        *[
            F.lit(list(values))[F.col("zone_no")].alias(f"center_{axis}")
            for axis, values in zip(_POSITION, zip(*centers))
        ],
    )


def fit_centers(epicenters: DataFrame, zones: int) -> list[Center]:
    """Fit cluster centers with Lloyd's algorithm, aggregating all events once per iteration.

    While there are too few zones, the farthest event in the widest zone becomes a new center.
    """
    centers = _initialize_centers(epicenters, zones)
    while centers:
        assignments = _assign_nearest_center(epicenters, centers)
        zone_stats = sorted(
            assignments.groupBy("zone_no")
            .agg(
                F.array(*map(F.avg, _POSITION)).alias("mean"),
                sum(F.max(axis) - F.min(axis) for axis in _POSITION).alias("extent"),
            )
            .collect()
        )
        means = [tuple(zone.mean) for zone in zone_stats]
        widest_zone = max(zone_stats, key=lambda zone: zone.extent)
        if len(zone_stats) < zones and widest_zone.extent > 0:
            members = assignments.where(F.col("zone_no") == widest_zone.zone_no)
            means.append(
                tuple(members.agg(F.max_by(F.array(*_POSITION), "distance")).first()[0])
            )
        elif (
            len(zone_stats) == len(centers)
            and max(map(math.dist, means, centers)) <= TOLERANCE
        ):
            break
        centers = means
    return centers


def _assign_nearest_center(
    epicenters: DataFrame, centers: Sequence[Center]
) -> DataFrame:
    """Add the ``zone_no`` of the nearest center and the squared ``distance`` to it."""
    offsets = [
        (F.col("latitude") - lat, F.col("longitude") - lon) for lat, lon in centers
    ]
    position = F.array_position("distances", F.col("distance"))
    return (
        epicenters.withColumn(
            "distances", F.array(*[dy * dy + dx * dx for dy, dx in offsets])
        )
        .withColumn("distance", F.array_min("distances"))
        .withColumn("zone_no", (position - 1).cast("int"))
    )


def _initialize_centers(epicenters: DataFrame, zones: int) -> list[Center]:
    """Return the centers from the best of several k-means++ restarts on coarse grid counts.

    A single run often ends in a poor local minimum, and restarting on the raw events would cost a
    scan per iteration. The collected data is bounded by the number of grid cells.
    """
    cells = (
        epicenters.groupBy(*grid_cell(_SEED_CELLS_PER_DEGREE))
        .agg(F.avg("latitude"), F.avg("longitude"), F.count("*"))
        .collect()
    )
    if len(cells) <= zones:
        return [tuple(cell[2:4]) for cell in sorted(cells)]
    grid = np.array(sorted(cells))
    points = grid[:, 2] + 1j * grid[:, 3]
    weights = grid[:, 4]
    rng = np.random.default_rng(0)

    def weighted_sq_distances(centers):
        return weights * np.abs(points[:, None] - centers).min(axis=1) ** 2

    def run_kmeans():
        centers = rng.choice(points, 1, p=weights / weights.sum())
        while len(centers) < zones:
            costs = weighted_sq_distances(centers)
            centers = np.append(centers, rng.choice(points, p=costs / costs.sum()))
        for _ in range(_SEED_STEPS):
            labels = np.abs(points[:, None] - centers).argmin(axis=1)
            member_weights = (labels == np.arange(len(centers))[:, None]) * weights
            member_weights = member_weights[member_weights.any(axis=1)]
            centers = (member_weights * points).sum(axis=1) / member_weights.sum(axis=1)
        return centers

    best_centers = min(
        (run_kmeans() for _ in range(_SEED_STARTS)),
        key=lambda c: weighted_sq_distances(c).sum(),
    )
    return [
        (center.real, center.imag)
        for center in sorted(best_centers.tolist(), key=lambda c: c.imag)
    ]
