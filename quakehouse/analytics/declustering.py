"""Decluster the catalog by separating independent earthquakes from their aftershock chains.

An event's parent is the latest larger event in the preceding day in the same or an adjacent cell.
Pairwise comparison would be quadratic in an active cell. Instead, each event is replicated to the
nine cells it can influence and each cell is sorted by time. The parent is then the nearest
preceding row with a larger magnitude, which can be found in a single sweep.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.geo import (
    CELL,
    cell_index,
    grid_cell,
    explode_neighbour_cells,
)
from quakehouse.functions.times import DAY, SECOND
from quakehouse.models.staging import filter_valid_events
from quakehouse.operators.graphs import find_roots
from quakehouse.operators.joins import salted_join
from quakehouse.operators.reuse import materialize

_SWEEP_SCHEMA = """
    cell_lat INT, cell_lon INT, micros BIGINT, magnitude DOUBLE, event_id STRING,
    parent_id STRING, role STRING
"""


def decluster(
    events: DataFrame, cells_per_degree: int = 4, window: int = DAY
) -> DataFrame:
    """Return each valid event's parent, mainshock, generation and family size.

    Generation 0 is the declustered catalog. ``window`` is in microseconds.
    """
    parents = find_parents(events, cells_per_degree, window)
    lineage = find_roots(parents.toDF("node", "parent")).toDF(
        "event_id", "parent_id", "mainshock_id", "generation"
    )
    family_sizes = lineage.groupBy("mainshock_id").agg(
        F.count("*").alias("family_size")
    )
    return salted_join(
        lineage, family_sizes, ["mainshock_id"], spread_by="event_id"
    ).select(*lineage.columns, "family_size")


def find_parents(events: DataFrame, cells_per_degree: int, window: int) -> DataFrame:
    """Map ``event_id`` to ``parent_id``, breaking time ties by larger magnitude, then smaller id.

    Rows are range-partitioned, so a skewed cell is spread across tasks. A task cannot see earlier
    partitions, so it marks events whose parent may be there as ``open``. It also emits as ``peak``
    the few trailing rows whose magnitude exceeds that of every later row in the partition. A join
    then resolves the ``open`` events against the ``peak`` rows.
    """
    # Equal timestamps sort by ascending magnitude, so a simultaneous event is never the parent.
    sort_keys = (
        _cell_minute_sort_key(cells_per_degree),
        "micros",
        "magnitude",
        F.desc("event_id"),
    )
    micros = F.unix_micros("event_datetime").alias("micros")
    gridded = filter_valid_events(events).select(
        *grid_cell(cells_per_degree), micros, "magnitude", "event_id"
    )
    replicated = materialize(gridded).select(
        explode_neighbour_cells(), "micros", "magnitude", "event_id"
    )
    sorted_events = replicated.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sweep_results = materialize(
        sorted_events.mapInArrow(_make_partition_sweeper(window), _SWEEP_SCHEMA)
    )
    resolved = sweep_results.where(F.col("role") == "settled").select(
        "event_id", "parent_id"
    )
    return resolved.unionByName(_find_cross_partition_parents(sweep_results, window))


def _find_cross_partition_parents(sweep_results: DataFrame, window: int) -> DataFrame:
    """Find the parents of ``open`` events among the ``peak`` rows of other partitions."""
    role = F.col("role")
    time_bucket = F.floor(F.col("micros") / window)
    unresolved = sweep_results.where(role == "open").withColumn("period", time_bucket)
    peaks = sweep_results.where(role == "peak").select(
        *CELL,
        F.struct("micros", "magnitude", "event_id").alias("peak"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("period"),
    )
    peak = F.col("peak")
    age = F.col("micros") - peak["micros"]
    is_candidate = age.between(1, window) & (peak["magnitude"] > F.col("magnitude"))
    latest_then_largest = F.struct(
        age, -peak["magnitude"], peak["event_id"].alias("event_id")
    )
    return (
        salted_join(
            unresolved, peaks, [*CELL, "period"], spread_by="event_id", how="left"
        )
        .groupBy("event_id")
        .agg(
            F.min(F.when(is_candidate, latest_then_largest))["event_id"].alias(
                "parent_id"
            )
        )
    )


def _cell_minute_sort_key(cells_per_degree: int) -> Column:
    """Pack cell and minute into one key. Spark sorts far faster with few ties on the first key."""
    minutes_in_calendar = 2**33
    minute = F.floor(F.col("micros") / (60 * SECOND))
    return cell_index(cells_per_degree) * minutes_in_calendar + minute


def _make_partition_sweeper(window: int):
    """Build the function that sweeps a sorted partition one Arrow batch at a time.

    The helpers are nested so they are serialized with it and executors do not need this package.
    """

    def find_previous_larger(magnitude, is_cell_start):
        """Return each row's nearest preceding index in its cell with a larger magnitude, or -1."""
        prev_idx = np.where(is_cell_start, -1, np.arange(len(magnitude)) - 1)
        pending = np.flatnonzero(prev_idx >= 0)
        while pending.size:
            pending = pending[magnitude[prev_idx[pending]] <= magnitude[pending]]
            prev_idx[pending] = prev_idx[prev_idx[pending]]
            pending = pending[prev_idx[pending] >= 0]
        return prev_idx

    def build_output_batch(rows, parents, roles):
        with_parents = rows.drop_columns("is_home").append_column("parent_id", parents)
        return with_parents.append_column("role", pa.array(roles, pa.string()))

    def sweep_partition(batches):
        peaks, first_row = None, None
        for batch in batches:
            # Only the peak rows need to be carried over from the previous batch.
            rows = batch if peaks is None else pa.concat_batches([peaks, batch])
            lat, lon, micros, magnitude = (
                rows[name].to_numpy()
                for name in ("cell_lat", "cell_lon", "micros", "magnitude")
            )
            first_row = first_row or (lat[0], lon[0], micros[0])
            near_start, near_end = (
                (lat == row_lat)
                & (lon == row_lon)
                & (np.abs(micros - row_micros) <= window)
                for row_lat, row_lon, row_micros in (
                    first_row,
                    (lat[-1], lon[-1], micros[-1]),
                )
            )
            prev_idx = find_previous_larger(
                magnitude, np.r_[True, (np.diff(lat) | np.diff(lon)) != 0]
            )
            has_parent = (prev_idx >= 0) & (micros - micros[prev_idx] <= window)

            should_emit = rows["is_home"].to_numpy(zero_copy_only=False)
            should_emit[: len(rows) - len(batch)] = False
            parents = rows["event_id"].take(
                pa.array(prev_idx[should_emit], mask=~has_parent[should_emit])
            )
            roles = np.where(
                ((prev_idx < 0) & near_start)[should_emit], "open", "settled"
            )
            yield build_output_batch(rows.filter(should_emit), parents, roles)

            suffix_max = np.r_[np.maximum.accumulate(magnitude[:0:-1])[::-1], -np.inf]
            peaks = rows.filter(near_end & (magnitude > suffix_max))
        if peaks is not None:
            null_parents = pa.nulls(len(peaks), peaks["event_id"].type)
            yield build_output_batch(peaks, null_parents, ["peak"] * len(peaks))

    return sweep_partition
