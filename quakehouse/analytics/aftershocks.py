"""Aftershock statistics for the first day after each major earthquake."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.classes import is_major
from quakehouse.functions.times import DAY, HOUR, micros_between
from quakehouse.models.staging import filter_valid_events
from quakehouse.operators.joins import salted_join, salt_join_inputs
from quakehouse.operators.proximity import (
    AXIS_COLUMNS,
    GRID_CELL_COLUMNS,
    POINT_COLUMNS,
    ProximityBounds,
    to_points,
    proximity_join,
)
from quakehouse.operators.reuse import materialize

AFTERSHOCK_WINDOW = ProximityBounds(km=50.0, earliest=1, latest=DAY)

_SHOCK_KEY = (*POINT_COLUMNS, "magnitude")
_MEASURE_COLUMNS = ("time", *AXIS_COLUMNS, "magnitude")
_TOTALS_SCHEMA = (
    "time LONG, x DOUBLE, y DOUBLE, z DOUBLE, magnitude DOUBLE, "
    "events LONG, first_hour_events LONG, largest DOUBLE, earliest LONG, comparisons LONG"
)

# Stop splitting a tree node once it has at most this many (event, unresolved mainshock) pairs.
_MAX_LEAF_PAIRS = 1 << 14
_MAX_TIME_SENTINEL = np.iinfo(np.int64).max


def aggregate_aftershocks(
    events: DataFrame, *aggregates: Column, reach: ProximityBounds = AFTERSHOCK_WINDOW
) -> DataFrame:
    """Aggregate the smaller events within ``reach`` of each major earthquake; null if it has none.

    Both join sides are deduplicated by time, position and magnitude. The aggregates can reference
    the ``aftershock``, its ``delay``, and the number of ``events`` it represents.
    """
    points, shocks = _build_points_and_shock_counts(events)
    # Mainshocks are rare, so replicating them over a finer grid is cheap and prunes most non-matches.
    fine_bounds = replace(reach, box_scale=0.5)
    totals = (
        proximity_join(shocks.where(is_major(F.col("magnitude"))), shocks, fine_bounds)
        .where(F.col("neighbour.magnitude") < F.col("origin.magnitude"))
        .select(
            *[f"origin.{name}" for name in _SHOCK_KEY],
            F.col("neighbour").alias("aftershock"),
            micros_between("origin.event_datetime", "neighbour.event_datetime").alias(
                "delay"
            ),
            "neighbour.events",
        )
        .groupBy(*_SHOCK_KEY)
        .agg(*aggregates)
    )
    return _join_totals_to_mainshocks(points, totals)


def aftershock_summary(
    events: DataFrame, reach: ProximityBounds = AFTERSHOCK_WINDOW
) -> DataFrame:
    """Return one summary row per major earthquake, including those without aftershocks."""
    points, shocks = _build_points_and_shock_counts(events)
    totals = (
        build_comparison_groups(shocks, reach)
        .where("follows")
        .groupBy(*[f"origin.{name}" for name in _SHOCK_KEY])
        .agg(
            F.sum("events").alias("aftershocks"),
            F.sum("first_hour_events").alias("first_hour_aftershocks"),
            F.max("largest").alias("largest_aftershock"),
            F.min("earliest").alias("first_aftershock_at"),
        )
    )
    return _join_totals_to_mainshocks(points, totals).fillna(
        0, ["aftershocks", "first_hour_aftershocks"]
    )


def build_comparison_groups(
    shocks: DataFrame, reach: ProximityBounds = AFTERSHOCK_WINDOW
) -> DataFrame:
    """Compute partial aggregates for each mainshock ``origin`` over disjoint groups of events.

    A group is a grid cell within ``reach`` of the mainshock, or one salt bucket of a skewed cell.
    ``follows`` flags groups with aftershocks, which ``events``, ``first_hour_events``, ``largest``
    and ``earliest`` summarise. ``comparisons`` counts the comparisons needed to find them. Events
    and mainshocks are shuffled by grid cell, but candidate pairs are never shuffled.
    """

    def get_measure_columns(side: str) -> list[Column]:
        time = F.unix_micros(f"{side}.event_datetime").alias("time")
        return [time, *[F.col(f"{side}.{name}") for name in _MEASURE_COLUMNS[1:]]]

    mainshocks = shocks.where(is_major(F.col("magnitude")))
    probes = reach.in_reached_boxes(mainshocks).select(
        *GRID_CELL_COLUMNS, *get_measure_columns("origin")
    )
    candidates = reach.in_own_box(shocks).select(
        *GRID_CELL_COLUMNS, *get_measure_columns("neighbour"), "neighbour.events"
    )
    candidates = materialize(
        candidates.join(probes, list(GRID_CELL_COLUMNS), "left_semi")
    )
    probes = probes.join(
        candidates.select(*GRID_CELL_COLUMNS).distinct(),
        list(GRID_CELL_COLUMNS),
        "left_semi",
    )
    candidates, probes, keys = salt_join_inputs(
        candidates, probes, GRID_CELL_COLUMNS, spread_by="*"
    )
    partial_totals = (
        candidates.groupBy(*keys)
        .cogroup(probes.groupBy(*keys))
        .applyInArrow(
            lambda events, origins: _aggregate_group_aftershocks(
                events, origins, reach
            ),
            _TOTALS_SCHEMA,
        )
    )
    origin = F.struct(
        F.timestamp_micros("time").alias("event_datetime"), *_MEASURE_COLUMNS[1:]
    )
    has_aftershocks = F.col("events") > 0
    return partial_totals.select(
        origin.alias("origin"),
        has_aftershocks.alias("follows"),
        "events",
        "first_hour_events",
        F.when(has_aftershocks, F.col("largest")).alias("largest"),
        F.when(has_aftershocks, F.timestamp_micros("earliest")).alias("earliest"),
        "comparisons",
    )


def _build_points_and_shock_counts(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    points = materialize(to_points(filter_valid_events(events), "magnitude"))
    return points, materialize(
        points.groupBy(*_SHOCK_KEY).agg(F.count("*").alias("events"))
    )


def _join_totals_to_mainshocks(points: DataFrame, totals: DataFrame) -> DataFrame:
    mainshocks = points.where(is_major(F.col("magnitude")))
    return salted_join(mainshocks, totals, _SHOCK_KEY, "event_id", how="left").select(
        "event_id", "event_datetime", "magnitude", *totals.columns[len(_SHOCK_KEY) :]
    )


def _aggregate_group_aftershocks(
    candidates: pa.Table, mainshocks: pa.Table, reach: ProximityBounds
) -> pa.Table:
    """Compute each mainshock's aftershock totals over one group of candidate events.

    Events are split recursively into tree nodes. A node is aggregated in bulk if it is entirely
    within a mainshock's bounds, below its magnitude and on one side of the first-hour cutoff. A
    node that straddles a boundary is bisected until it is small enough for pairwise comparison.
    As in a range tree, only nodes on the query boundaries need further work.
    """
    shocks, origins = (
        [t[name].to_numpy() for name in _MEASURE_COLUMNS]
        for t in (candidates, mainshocks)
    )
    event_counts = candidates["events"].to_numpy().astype(np.int64)
    aftershock_counts, first_hour_counts, comparisons = np.zeros(
        (3, len(mainshocks)), np.int64
    )
    largest = np.full(len(mainshocks), -np.inf)
    earliest = np.full(len(mainshocks), _MAX_TIME_SENTINEL)

    def is_within_radius(x: np.ndarray, y: np.ndarray, z: np.ndarray) -> np.ndarray:
        return x * x + y * y + z * z <= reach.chord_km**2

    def update_totals(
        indices: np.ndarray, count, first_hour_count, magnitude, time
    ) -> None:
        aftershock_counts[indices] += count
        first_hour_counts[indices] += first_hour_count
        largest[indices] = np.maximum(largest[indices], magnitude)
        earliest[indices] = np.minimum(earliest[indices], time)

    stack = (
        [(np.arange(len(candidates)), np.arange(len(mainshocks)))]
        if len(candidates)
        else []
    )
    while stack:
        event_idx, origin_idx = stack.pop()
        times, *coords, magnitudes = (values[event_idx] for values in shocks)
        origin_time, *origin_coords, origin_magnitude = (
            values[origin_idx] for values in origins
        )
        comparisons[origin_idx] += 1
        min_delay = times.min() - origin_time
        max_delay = times.max() - origin_time
        offset_ranges = [
            (axis.min() - centre, axis.max() - centre)
            for axis, centre in zip(coords, origin_coords)
        ]
        overlaps = is_within_radius(
            *[np.maximum(np.maximum(low, -high), 0) for low, high in offset_ranges]
        )
        overlaps &= (
            (min_delay <= reach.latest)
            & (max_delay >= reach.earliest)
            & (magnitudes.min() < origin_magnitude)
        )
        crosses_boundary = overlaps & [
            ~is_within_radius(*[np.maximum(-low, high) for low, high in offset_ranges]),
            (min_delay < reach.earliest)
            | (max_delay > reach.latest)
            | (min_delay <= HOUR) & (max_delay > HOUR),
            magnitudes.max() >= origin_magnitude,
        ]
        unresolved = crosses_boundary.any(axis=0)
        weights = event_counts[event_idx]
        contained = overlaps & ~unresolved
        total = weights.sum()
        update_totals(
            origin_idx[contained],
            total,
            total * (max_delay[contained] <= HOUR),
            magnitudes.max(),
            times.min(),
        )

        origin_idx = origin_idx[unresolved]
        if len(event_idx) * len(origin_idx) > _MAX_LEAF_PAIRS:
            split_values = (max(coords, key=np.ptp), times, magnitudes)[
                crosses_boundary.sum(axis=1).argmax()
            ]
            partitioned_idx = event_idx[
                np.argpartition(split_values, len(event_idx) // 2)
            ]
            stack += [
                (half, origin_idx)
                for half in np.split(partitioned_idx, [len(event_idx) // 2])
            ]
        elif len(origin_idx):
            origin_time, *origin_coords, origin_magnitude = (
                values[origin_idx, None] for values in origins
            )
            comparisons[origin_idx] += len(event_idx)
            delays = times - origin_time
            is_aftershock = is_within_radius(
                *[axis - centre for axis, centre in zip(coords, origin_coords)]
            ) & (magnitudes < origin_magnitude)
            is_aftershock &= (delays >= reach.earliest) & (delays <= reach.latest)
            update_totals(
                origin_idx,
                is_aftershock @ weights,
                (is_aftershock & (delays <= HOUR)) @ weights,
                np.where(is_aftershock, magnitudes, -np.inf).max(axis=1),
                np.where(is_aftershock, times, _MAX_TIME_SENTINEL).min(axis=1),
            )
    totals = {
        "events": aftershock_counts,
        "first_hour_events": first_hour_counts,
        "comparisons": comparisons,
    }
    extremes = {"largest": largest, "earliest": earliest}
    return pa.table(dict(zip(_MEASURE_COLUMNS, origins)) | totals | extremes)
