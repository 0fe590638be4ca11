"""Seismicity per grid cell. Events without valid coordinates are excluded."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.functions.geo import (
    CELL,
    cell_index,
    grid_cell,
    explode_neighbour_cells,
)
from quakehouse.functions.status import DEFAULT_FRESHNESS_THRESHOLDS
from quakehouse.functions.times import HOUR, micros_between
from quakehouse.models.staging import filter_valid_locations
from quakehouse.operators.graphs import connected_components
from quakehouse.operators.ordering import OrderedGroups, lag
from quakehouse.operators.reuse import materialize

# Feeds report magnitudes in steps of this size.
MAGNITUDE_STEP = 0.1


def assign_grid_cells(events: DataFrame, cells_per_degree: int) -> DataFrame:
    """Filter to events with valid coordinates and add ``cell_lat`` and ``cell_lon``."""
    return filter_valid_locations(events).select("*", *grid_cell(cells_per_degree))


def density_pyramid(events: DataFrame, levels: Sequence[int] = (1, 4, 16)) -> DataFrame:
    """Aggregate non-empty cells at each zoom level (in cells per degree) in a single scan."""
    return (
        filter_valid_locations(events)
        .withColumn("cells_per_degree", F.explode(F.lit(list(levels))))
        .groupBy("cells_per_degree", *grid_cell(F.col("cells_per_degree")))
        .agg(
            F.count("*").alias("events"),
            F.count_if("is_high_magnitude").alias("high_magnitude_count"),
            F.count_if(F.col("depth_category") == "shallow").alias("shallow_count"),
            F.max("magnitude").alias("max_magnitude"),
            F.max("event_datetime").alias("latest_event_datetime"),
        )
    )


def unusually_active_days(
    events: DataFrame, baseline_days: int = 28, factor: float = 3, min_events: int = 5
) -> DataFrame:
    """Find days when a one-degree cell's count exceeds ``factor`` times its trailing daily mean.

    Days too early in the catalog to have a full baseline window are excluded.
    """
    daily_totals = materialize(
        assign_grid_cells(events, 1)
        .groupBy(*CELL, "event_date")
        .agg(F.count("*").alias("events"), F.max("magnitude").alias("max_magnitude"))
    )
    first_eligible_date = F.date_add(
        daily_totals.agg(F.min("event_date")).scalar(), baseline_days
    )
    cell_window = Window.partitionBy(*CELL).orderBy(F.unix_date("event_date"))
    trailing_count = F.sum("events").over(cell_window.rangeBetween(-baseline_days, -1))
    baseline = F.coalesce(trailing_count, F.lit(0)).alias("baseline_events")
    return (
        daily_totals.select(*CELL, "event_date", "events", baseline, "max_magnitude")
        .where(F.col("event_date") >= first_eligible_date)
        .where(F.col("events") >= min_events)
        .where(baseline_days * F.col("events") > factor * F.col("baseline_events"))
    )


def pauses(events: DataFrame) -> DataFrame:
    """Count natural gaps between events that exceed freshness thresholds, per one-degree cell."""
    event_times = (
        assign_grid_cells(events, 1).select(*CELL, "event_datetime").distinct()
    )
    gap = micros_between("gap_start", "event_datetime")
    longest_then_earliest = F.struct((-gap).alias("shortness"), "gap_start")
    return (
        OrderedGroups.of(event_times, CELL, ["event_datetime"])
        .measure(gap_start=lag(F.col("event_datetime")))
        .rows.where(F.col("gap_start").isNotNull())
        .groupBy(*CELL)
        .agg(
            F.count("*").alias("gaps"),
            F.count_if(gap > DEFAULT_FRESHNESS_THRESHOLDS.warn_hours * HOUR).alias(
                "gaps_over_2h"
            ),
            F.count_if(gap > DEFAULT_FRESHNESS_THRESHOLDS.fail_hours * HOUR).alias(
                "gaps_over_12h"
            ),
            (F.max(gap) / HOUR).alias("longest_gap_hours"),
            F.min(longest_then_earliest)["gap_start"].alias("longest_gap_start"),
        )
    )


def gutenberg_richter(
    events: DataFrame, completeness: float = 3.5, min_events: int = 10
) -> DataFrame:
    """Fit the Gutenberg-Richter law per one-degree cell by maximum likelihood (Aki, 1965)."""
    count, b_value = F.col("events"), F.col("b_value")
    mean_excess = F.col("mean_magnitude") - (completeness - MAGNITUDE_STEP / 2)
    return (
        assign_grid_cells(
            events.where(
                F.col("magnitude_valid") & (F.col("magnitude") >= completeness)
            ),
            1,
        )
        .groupBy(*CELL)
        .agg(F.count("*").alias("events"), F.avg("magnitude").alias("mean_magnitude"))
        .where(count >= min_events)
        .withColumn("b_value", math.log10(math.e) / mean_excess)
        .withColumn("b_error", b_value / F.sqrt(count))
        .withColumn("a_value", F.log10(count) + completeness * b_value)
    )


def completeness_limits(
    events: DataFrame, min_events: int = 50, margin: int = 2
) -> DataFrame:
    """Estimate the magnitude of completeness and the b-value above it, per one-degree cell.

    Smaller events are always more frequent, so lower counts below the modal magnitude bin indicate
    undetected events. The estimate is that bin plus ``margin`` steps (maximum curvature; Woessner
    and Wiemer, 2005).
    """
    steps_per_unit = round(1 / MAGNITUDE_STEP)
    step = F.col("step")
    count = F.col("count")
    cutoff_step = F.col("lowest")
    frequency_window = Window.partitionBy(*CELL).orderBy(count.desc(), step)
    complete_count = F.when(step >= cutoff_step, count).otherwise(0)
    mean_excess = F.try_divide(
        F.sum(complete_count * (step - cutoff_step + 0.5)), F.sum(complete_count)
    )
    return (
        assign_grid_cells(events.where("magnitude_valid"), 1)
        .groupBy(
            *CELL, F.floor(F.col("magnitude") * steps_per_unit + 0.5).alias("step")
        )
        .count()
        .withColumn("lowest", F.first(step).over(frequency_window) + margin)
        .groupBy(*CELL)
        .agg(
            F.sum(count).alias("events"),
            (F.max(cutoff_step) / steps_per_unit).alias("completeness_magnitude"),
            F.sum(complete_count).alias("complete_events"),
            (steps_per_unit * math.log10(math.e) / mean_excess).alias("b_value"),
        )
        .where(F.col("events") >= min_events)
    )


def dense_zones(
    events: DataFrame,
    cells_per_degree: int = 8,
    min_events: int = 3,
    one_part_in: int = 20_000,
) -> DataFrame:
    """Group adjacent dense cells, including diagonal neighbours, into connected zones.

    A dense cell contains at least ``1 / one_part_in`` of all events with valid coordinates, so
    there are at most ``one_part_in`` dense cells regardless of catalog size.
    """
    count = F.col("events")
    cell_counts = materialize(
        assign_grid_cells(events, cells_per_degree)
        .groupBy(*CELL)
        .agg(F.count("*").alias("events"))
    )
    total = cell_counts.agg(F.sum(count)).first()[0]
    node = cell_index(cells_per_degree)
    dense_cells = cell_counts.where(
        (count >= min_events) & (count * one_part_in >= F.lit(total))
    )
    dense_cells = dense_cells.withColumn("node", node)

    neighbours = dense_cells.select(
        F.col("node").alias("a"), explode_neighbour_cells()
    ).select("a", node.alias("b"))
    edges = neighbours.where("a < b").join(
        dense_cells.select(F.col("node").alias("b")), "b", "left_semi"
    )
    zone_window = Window.partitionBy(F.coalesce("component", "node"))
    first_cell = F.min(F.struct(*CELL)).over(zone_window)
    return dense_cells.join(connected_components(edges), "node", "left").select(
        *CELL,
        "events",
        first_cell["cell_lat"].alias("zone_lat"),
        first_cell["cell_lon"].alias("zone_lon"),
        F.count("*").over(zone_window).alias("zone_cells"),
        F.sum(count).over(zone_window).alias("zone_events"),
    )
