"""Detect near-duplicate events, which arise when a corrected time or location creates a new key."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.geo import has_valid_coordinates
from quakehouse.functions.times import SECOND, micros_between
from quakehouse.models.staging import filter_valid_locations
from quakehouse.operators.graphs import connected_components
from quakehouse.operators.joins import salted_join, salt_join_inputs
from quakehouse.operators.proximity import (
    GRID_CELL_COLUMNS,
    EXTENT_COLUMNS,
    POINT_COLUMNS,
    ProximityBounds,
    to_points,
    get_grid_cell,
    distance_km,
    point_extent,
    extent_aggregates,
    proximity_join,
)
from quakehouse.operators.reuse import materialize
from quakehouse.quality.keys import deduplication_order

MATCH_KM = 20.0
MATCH_MICROS = 10 * SECOND

# In the worst case, each probe point is compared with every point in the target cell.
_PROBES_PER_TASK = 2_000


def matching_pairs(
    events: DataFrame, km: float = MATCH_KM, micros: int = MATCH_MICROS
) -> DataFrame:
    """Return each pair of events within the distance and time thresholds exactly once.

    Output is quadratic in the number of duplicates of an event. ``identity_clusters`` avoids
    enumerating these pairs.
    """
    origin = F.col("origin")
    neighbour = F.col("neighbour")
    micros_apart = micros_between(origin["event_datetime"], neighbour["event_datetime"])
    points = materialize(to_points(filter_valid_locations(events)))
    return _find_close_pairs(points, km, micros).select(
        F.least(origin["event_id"], neighbour["event_id"]).alias("event_id_a"),
        F.greatest(origin["event_id"], neighbour["event_id"]).alias("event_id_b"),
        (micros_apart / SECOND).alias("seconds_apart"),
        distance_km(origin, neighbour).alias("distance_km"),
    )


def identity_clusters(
    events: DataFrame, km: float = MATCH_KM, micros: int = MATCH_MICROS
) -> DataFrame:
    """Cluster events by transitive matches and flag the preferred record in each cluster.

    Events are bucketed into grid cells small enough that any two in the same cell match. Each cell
    is therefore one graph node regardless of its event count, and only edges between cells need
    to be computed.
    """
    cell_columns = _fine_grid_box(F.struct(*POINT_COLUMNS), km, micros)
    points = materialize(
        to_points(filter_valid_locations(events), "ingestion_time").select(
            "*", *cell_columns
        )
    )
    cells = materialize(
        points.groupBy(*GRID_CELL_COLUMNS)
        .agg(
            F.min(F.struct("event_id", *POINT_COLUMNS)).alias("leader"),
            F.min(deduplication_order()).alias("preferred"),
            F.count("*").alias("members"),
            *extent_aggregates(),
        )
        .select(*GRID_CELL_COLUMNS, "leader.*", "preferred", "members", *EXTENT_COLUMNS)
    )

    components = connected_components(_build_box_edges(cells, points, km, micros))
    clustered_cells = materialize(
        cells.join(components.withColumnRenamed("node", "event_id"), "event_id", "left")
        .where(F.col("component").isNotNull() | (F.col("members") > 1))
        .withColumn("cluster_id", F.coalesce("component", "event_id"))
    )
    clusters = clustered_cells.groupBy("cluster_id").agg(
        F.sum("members").alias("cluster_size"),
        F.min("preferred")["event_id"].alias("preferred_id"),
    )
    clusters_by_cell = salted_join(
        clustered_cells, clusters, ["cluster_id"], spread_by="event_id"
    ).select(*GRID_CELL_COLUMNS, *clusters.columns)

    unlocated_events = events.where(~has_valid_coordinates().eqNullSafe(True)).select(
        "event_id"
    )
    return (
        salted_join(
            points,
            clusters_by_cell,
            GRID_CELL_COLUMNS,
            spread_by="event_id",
            how="left",
        )
        .unionByName(unlocated_events, allowMissingColumns=True)
        .select(
            "event_id",
            F.coalesce("cluster_id", "event_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
            (F.coalesce("preferred_id", "event_id") == F.col("event_id")).alias(
                "is_preferred"
            ),
        )
    )


def _fine_grid_box(point: Column, km: float, micros: int) -> list[Column]:
    """Return the point's grid cell, sized so its diagonal is just under the match distance."""
    return get_grid_cell(point, 0.99 * km / math.sqrt(3), micros)


def _find_close_pairs(points: DataFrame, km: float, micros: int) -> DataFrame:
    """Return each pair within the thresholds once, with the earlier point as ``origin``."""

    def get_sort_key(side: str):
        return F.struct(f"{side}.event_datetime", f"{side}.event_id")

    pairs = proximity_join(
        points, points, ProximityBounds(km, earliest=0, latest=micros, box_scale=4)
    )
    return pairs.where(get_sort_key("origin") < get_sort_key("neighbour"))


def _build_box_edges(
    cells: DataFrame, points: DataFrame, km: float, micros: int
) -> DataFrame:
    """Build edges ``(a, b)`` between the representatives of cells linked by a matching event pair.

    Such representatives are at most ``3 * km`` and ``2 * micros`` apart, and the grid geometry
    bounds the number of cells in that range. Other points are compared only if the representatives
    do not match but the cells' bounding boxes might, and the search stops at the first match.
    """
    bounds = ProximityBounds(km, earliest=-micros, latest=micros)
    origin = F.col("origin")
    neighbour = F.col("neighbour")
    verification_fields = F.struct(
        *_fine_grid_box(origin, km, micros),
        F.struct(*_fine_grid_box(neighbour, km, micros)).alias("other_box"),
        F.struct(*[neighbour[name].alias(name) for name in EXTENT_COLUMNS]).alias(
            "other_extent"
        ),
    )
    candidates = materialize(
        _find_close_pairs(
            cells.select("event_id", *POINT_COLUMNS, *EXTENT_COLUMNS),
            3 * km,
            2 * micros,
        )
        .where(bounds.may_cover(origin, neighbour))
        .select(
            origin["event_id"].alias("a"),
            neighbour["event_id"].alias("b"),
            F.when(~bounds.covers(origin, neighbour), verification_fields).alias(
                "doubt"
            ),
        )
    )
    confirmed = candidates.where(F.col("doubt").isNull()).select("a", "b")
    unverified = candidates.where(F.col("doubt").isNotNull()).select(
        "a", "b", "doubt.*"
    )
    return (
        confirmed
        if unverified.isEmpty()
        else confirmed.union(_verify_candidate_edges(unverified, points, bounds))
    )


def _verify_candidate_edges(
    candidate_edges: DataFrame, points: DataFrame, bounds: ProximityBounds
) -> DataFrame:
    """Keep candidate edges with at least one matching pair of points across their two cells."""

    def get_distinct_points(alias: str) -> DataFrame:
        return points.select(
            *GRID_CELL_COLUMNS, F.struct(*POINT_COLUMNS).alias(alias)
        ).distinct()

    candidate_points = materialize(
        salted_join(
            get_distinct_points("origin"),
            candidate_edges,
            GRID_CELL_COLUMNS,
            spread_by="origin",
        )
        .where(bounds.may_cover(point_extent(F.col("origin")), F.col("other_extent")))
        .select("a", "b", "origin", "other_box.*")
    )
    probes, targets, join_keys = salt_join_inputs(
        candidate_points,
        get_distinct_points("neighbour"),
        GRID_CELL_COLUMNS,
        spread_by="origin",
        rows_per_task=_PROBES_PER_TASK,
    )
    key_conditions = [probes[key] == targets[key] for key in join_keys]
    is_match = bounds.covers(F.col("origin"), F.col("neighbour"))
    return (
        probes.join(targets, [*key_conditions, is_match], "left_semi")
        .select("a", "b")
        .distinct()
    )
