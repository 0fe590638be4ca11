"""Spatiotemporal proximity joins between events, implemented as an equi-join on grid cells.

Positions are converted to Earth-centred ``x``, ``y`` and ``z`` coordinates, which are continuous at
the date line and the poles. Chord length increases with great-circle distance, so a bound on one
is a bound on the other, and comparing a pair of points needs no trigonometry.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.geo import EARTH_RADIUS_KM
from quakehouse.functions.times import micros_between, period_index, add_micros
from quakehouse.operators.joins import salted_join

AXIS_COLUMNS = ("x", "y", "z")
POINT_COLUMNS = ("event_datetime", *AXIS_COLUMNS)
EXTENT_COLUMNS = tuple(
    f"{bound}_{name}" for bound in ("min", "max") for name in POINT_COLUMNS
)
GRID_CELL_COLUMNS = ("box_t", "box_x", "box_y", "box_z")

# Each row in a cell is compared with every origin in range of it, so the salting threshold is low.
_ROWS_PER_TASK = 2_000

# Pad the search radius by a millimetre so that floating-point error cannot exclude a cell.
_MARGIN_KM = 1e-6


def to_points(events_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``event_id``, ``event_datetime``, Cartesian coordinates in km and ``extra_cols``."""
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    coords = (
        xy_radius * F.cos(lon),
        xy_radius * F.sin(lon),
        EARTH_RADIUS_KM * F.sin(lat),
    )
    coord_cols = [coord.alias(name) for coord, name in zip(coords, AXIS_COLUMNS)]
    return events_df.select("event_id", "event_datetime", *coord_cols, *extra_cols)


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance between two point structs."""
    sine = F.sqrt(_squared_chord(a, b)) / (2 * EARTH_RADIUS_KM)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(sine, F.lit(1.0)))


def get_grid_cell(point: Column, side_km: float, duration_micros: int) -> list[Column]:
    """Return the grid cell indices of a point struct, given the cell's side length and duration."""
    spatial_indices = [F.floor(point[axis] / side_km) for axis in AXIS_COLUMNS]
    indices = [period_index(point["event_datetime"], duration_micros), *spatial_indices]
    return [index.alias(name) for index, name in zip(indices, GRID_CELL_COLUMNS)]


def extent_aggregates() -> list[Column]:
    """Return the min/max aggregates (``EXTENT_COLUMNS``) that bound points in space and time."""
    bounds = [*map(F.min, POINT_COLUMNS), *map(F.max, POINT_COLUMNS)]
    return [bound.alias(name) for bound, name in zip(bounds, EXTENT_COLUMNS)]


def point_extent(point: Column) -> Column:
    """Return the extent struct of a single point struct."""
    return F.struct(
        *[
            point[field].alias(name)
            for field, name in zip(POINT_COLUMNS * 2, EXTENT_COLUMNS)
        ]
    )


@dataclass(frozen=True)
class ProximityBounds:
    """Inclusive distance and time bounds between an origin and its neighbours.

    ``earliest`` and ``latest`` are microseconds after the origin, negative for before it.
    ``box_scale`` is the grid cell size as a multiple of the search range. It never affects the
    result: smaller cells mean fewer comparisons, and larger cells fewer copies of each origin.
    """

    km: float
    earliest: int
    latest: int
    box_scale: float = 1

    def covers(self, origin: Column, neighbour: Column) -> Column:
        """Return the exact proximity predicate for two point structs."""
        delta_micros = micros_between(
            origin["event_datetime"], neighbour["event_datetime"]
        )
        in_time_range = delta_micros.between(self.earliest, self.latest)
        return in_time_range & (_squared_chord(origin, neighbour) <= self.chord_km**2)

    def may_cover(self, origin_extent: Column, neighbour_extent: Column) -> Column:
        """Return a pruning predicate for two extent structs. If false, no pair of points matches."""

        def axis_gap(axis: str) -> Column:
            gap_above = neighbour_extent[f"min_{axis}"] - origin_extent[f"max_{axis}"]
            gap_below = origin_extent[f"min_{axis}"] - neighbour_extent[f"max_{axis}"]
            return F.greatest(gap_above, gap_below, F.lit(0.0))

        min_delta = micros_between(
            origin_extent["max_event_datetime"], neighbour_extent["min_event_datetime"]
        )
        max_delta = micros_between(
            origin_extent["min_event_datetime"], neighbour_extent["max_event_datetime"]
        )
        in_time_range = (min_delta <= self.latest) & (max_delta >= self.earliest)
        return in_time_range & (
            sum(axis_gap(axis) * axis_gap(axis) for axis in AXIS_COLUMNS)
            <= self.chord_km**2
        )

    def in_own_box(self, neighbours_df: DataFrame) -> DataFrame:
        """Return one row per point, with the ``neighbour`` struct and its grid cell."""
        cell_cols = get_grid_cell(
            F.struct(*POINT_COLUMNS), self._side_km, self._duration
        )
        return neighbours_df.select(
            F.struct(*neighbours_df.columns).alias("neighbour"), *cell_cols
        )

    def in_reached_boxes(self, origins_df: DataFrame) -> DataFrame:
        """Explode each point into one ``origin`` struct per grid cell in its search range."""
        radius_km = self.km + _MARGIN_KM
        index_bounds = [
            [period_index(add_micros("event_datetime", offset_micros), self._duration)]
            + [
                F.floor((F.col(axis) + offset_km) / self._side_km)
                for axis in AXIS_COLUMNS
            ]
            for offset_micros, offset_km in (
                (self.earliest, -radius_km),
                (self.latest, radius_km),
            )
        ]
        exploded_df = origins_df
        for name, min_index, max_index in zip(GRID_CELL_COLUMNS, *index_bounds):
            exploded_df = exploded_df.withColumn(
                name, F.explode(F.sequence(min_index, max_index))
            )
        return exploded_df.select(
            F.struct(*origins_df.columns).alias("origin"), *GRID_CELL_COLUMNS
        )

    @property
    def chord_km(self) -> float:
        """The search radius as a chord length."""
        return 2 * EARTH_RADIUS_KM * math.sin(self.km / (2 * EARTH_RADIUS_KM))

    @property
    def _side_km(self) -> float:
        return 2 * (self.km + _MARGIN_KM) * self.box_scale

    @property
    def _duration(self) -> int:
        return math.ceil((self.latest - self.earliest + 1) * self.box_scale)


def proximity_join(
    origins_df: DataFrame, neighbours_df: DataFrame, bounds: ProximityBounds
) -> DataFrame:
    """Return the ``origin`` and ``neighbour`` structs for each pair of points within ``bounds``."""
    candidates_df = salted_join(
        bounds.in_own_box(neighbours_df),
        bounds.in_reached_boxes(origins_df),
        GRID_CELL_COLUMNS,
        spread_by="neighbour",
        rows_per_task=_ROWS_PER_TASK,
    )
    is_within_bounds = bounds.covers(F.col("origin"), F.col("neighbour"))
    return candidates_df.where(is_within_bounds).select("origin", "neighbour")


def _squared_chord(a: Column, b: Column) -> Column:
    dx, dy, dz = (a[axis] - b[axis] for axis in AXIS_COLUMNS)
    return dx * dx + dy * dy + dz * dz
