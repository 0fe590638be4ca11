"""Regression terms for the expected event count per grid cell and time step.

The background terms are a constant baseline and the long-run rates of the cell and its neighbours.
As in Marsan and Lengliné (2008), the triggering kernel is nonparametric: it has one term per
size group, delay band and ring (own or adjacent cell). Events are pre-aggregated by cell and step,
so downstream work is bounded by the number of cells and steps. A step's ``age`` counts back from
the origin, an exact timestamp: the step ending at the origin has age 1.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.analytics.areas import assign_grid_cells
from quakehouse.functions.geo import CELL, MONITORED_AREA, explode_neighbour_cells
from quakehouse.functions.times import DAY, HOUR, period_index, add_micros
from quakehouse.operators.frames import create_local_df
from quakehouse.operators.reuse import materialize

CELLS_PER_DEGREE = 2
STEP = 6 * HOUR

# Groups of magnitude classes that share triggering weights.
SIZE_GROUPS = (
    ("micro", "minor", "light"),
    ("moderate",),
    ("strong",),
    ("major", "great"),
)

# Number of cells in each ring that an event affects.
RING_CELL_COUNTS = {"own": 1, "adjacent": 8}

NUM_BACKGROUND_TERMS = 1 + len(RING_CELL_COUNTS)


@dataclass(frozen=True)
class ModelHyperparameters:
    """Model settings that are fixed rather than fitted.

    An event can trigger others for ``memory_days``; 0 gives a background-only model. A catalog-wide
    gap counts as observed for at most ``longest_silence`` times the median gap. At 10, about one in
    a thousand gaps between random events exceeds the cap; ``math.inf`` disables it.
    """

    memory_days: int = 7
    longest_silence: float = 10

    @property
    def memory_steps(self) -> int:
        """The maximum triggering delay, in steps."""
        return self.memory_days * DAY // STEP

    @property
    def delay_bands(self) -> list[tuple[int, int]]:
        """Inclusive delay ranges sharing a weight: one step, up to a day, then doubling widths."""
        bands, first, last = [], 1, 1
        while first <= self.memory_steps:
            bands.append((first, min(last, self.memory_steps)))
            first = last + 1
            last = (2 ** len(bands) - 1) * DAY // STEP
        return bands

    @property
    def triggers(self) -> list[tuple[int, tuple[int, int], str]]:
        """The size group, delay band and ring of each triggering term."""
        return list(
            product(range(len(SIZE_GROUPS)), self.delay_bands, RING_CELL_COUNTS)
        )


DEFAULT_HYPERPARAMETERS = ModelHyperparameters()


@dataclass(frozen=True)
class Calendar:
    """The ``ages`` and ``events`` counts of non-empty steps, and the ages of all ``observed`` steps.

    A step's long-run rate excludes ``margin`` steps on either side, so that its own triggers and
    aftershocks do not leak into the background rate.
    """

    ages: np.ndarray
    events: np.ndarray
    observed: np.ndarray
    margin: int

    @classmethod
    def of(cls, counts: DataFrame, shape: ModelHyperparameters) -> "Calendar":
        """Build a calendar from event counts, capping the observed length of catalog-wide gaps.

        Without the cap, one mistyped year could add a century of apparent inactivity.
        """
        step_totals = sorted(counts.groupBy("age").sum("events").collect())
        ages, event_counts = np.array(step_totals, dtype=np.int64).reshape(-1, 2).T
        if not step_totals:
            return cls(ages, event_counts, ages, 0)
        gaps = np.diff(ages, prepend=0)
        capped_gaps = np.minimum(gaps, shape.longest_silence * np.median(gaps)).astype(
            int
        )
        observed = [
            np.arange(age - gap, age) + 1 for age, gap in zip(ages, capped_gaps)
        ]
        margin = min(shape.memory_steps, int(capped_gaps.sum()) // 5)
        return cls(ages, event_counts, np.concatenate(observed), margin)

    def steps_far_from(self, ages: np.ndarray) -> np.ndarray:
        """Count the observed steps outside each age's margin: its long-run rate's denominator."""
        return np.maximum(
            self._sum_far_from(ages, self.observed, np.ones(len(self.observed))), 1
        )

    def long_run_exposure(self) -> float:
        """Return the long-run rate of the whole grid, summed over the observed steps."""
        event_counts = self._sum_far_from(self.observed, self.ages, self.events)
        return (event_counts / self.steps_far_from(self.observed)).sum()

    def _sum_far_from(
        self, ages: np.ndarray, value_ages: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        prefix_sums = np.r_[0, values.cumsum()]
        start = value_ages.searchsorted(ages - self.margin)
        end = value_ages.searchsorted(ages + self.margin + 1)
        return prefix_sums[-1] - prefix_sums[end] + prefix_sums[start]


def count_events(events: DataFrame, origin: int) -> DataFrame:
    """Count valid ``events`` per cell, ``age`` and magnitude class, and add the ``size`` group."""
    category = F.col("magnitude_category")
    size_group = F.coalesce(
        *[F.when(category.isin(*names), i) for i, names in enumerate(SIZE_GROUPS)]
    )
    return (
        assign_grid_cells(events.where("magnitude_valid"), CELLS_PER_DEGREE)
        .withColumn("age", -period_index(add_micros("event_datetime", -origin), STEP))
        .groupBy(*CELL, "age", "magnitude_category")
        .agg(F.count("*").alias("events"))
        .withColumn("size", size_group)
    )


def covered_cells(counts: DataFrame) -> DataFrame:
    """Return the model's cells: the monitored area, plus cells with events and their neighbours."""

    def explode_cell_range(low: float, high: float) -> Column:
        first, last = (
            F.lit(math.floor(edge * CELLS_PER_DEGREE)) for edge in (low, high)
        )
        return F.explode(F.sequence(first, last))

    monitored_cells = (
        counts.sparkSession.range(1)
        .select(
            explode_cell_range(MONITORED_AREA.south, MONITORED_AREA.north).alias(
                "cell_lat"
            )
        )
        .withColumn(
            "cell_lon", explode_cell_range(MONITORED_AREA.west, MONITORED_AREA.east)
        )
    )
    return (
        counts.select(explode_neighbour_cells())
        .select(*CELL)
        .union(monitored_cells)
        .distinct()
    )


def build_design_matrix(
    counts: DataFrame, calendar: Calendar, shape: ModelHyperparameters
) -> DataFrame:
    """Return the ``events`` count and ``terms`` array for each cell and step that has events."""

    def sum_ring_events(ring: str, size: int) -> Column:
        matches = (F.col("is_home") == (ring == "own")) & (F.col("size") == size)
        return F.sum(F.when(matches, F.col("events")).otherwise(0)).alias(
            f"{ring}_{size}"
        )

    def window_sum(column: str, start: int, end: int) -> Column:
        window = Window.partitionBy(*CELL).orderBy("age").rangeBetween(start, end)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    sizes = range(len(SIZE_GROUPS))
    ring_counts = (
        counts.select(explode_neighbour_cells(), "age", "size", "events")
        .groupBy(*CELL, "age")
        .agg(
            *[
                sum_ring_events(ring, size)
                for ring in RING_CELL_COUNTS
                for size in sizes
            ]
        )
        .withColumns(
            {
                ring: sum(F.col(f"{ring}_{size}") for size in sizes)
                for ring in RING_CELL_COUNTS
            }
        )
    )
    step_count_rows = zip(
        calendar.ages.tolist(), calendar.steps_far_from(calendar.ages).tolist()
    )
    long_run_steps = F.broadcast(
        create_local_df(counts.sparkSession, step_count_rows, "age BIGINT, far DOUBLE")
    )
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    margin_frame = (-calendar.margin, calendar.margin)
    terms = F.array(
        F.lit(1.0),
        *[
            (window_sum(ring, *full_frame) - window_sum(ring, *margin_frame))
            / F.col("far")
            for ring in RING_CELL_COUNTS
        ],
        *[window_sum(f"{ring}_{size}", *band) for size, band, ring in shape.triggers],
    )
    return materialize(
        ring_counts.join(long_run_steps, "age")
        .select(*CELL, "age", F.col("own").alias("events"), terms.alias("terms"))
        .where(F.col("events") > 0)
    )


def compute_exposures(
    counts: DataFrame, calendar: Calendar, shape: ModelHyperparameters
) -> np.ndarray:
    """Sum each term over all cells and steps, including those with no events."""
    later_steps = F.least(F.col("age") - 1, F.lit(shape.memory_steps))
    sizes, max_delays, event_counts = np.array(
        counts.groupBy("size", later_steps).sum("events").collect()
    ).T

    def band_exposure(size: int, first: int, last: int) -> int:
        return (event_counts * np.clip(max_delays - first + 1, 0, last - first + 1))[
            sizes == size
        ].sum()

    baseline = covered_cells(counts).count() * len(calendar.observed)
    long_run = [
        calendar.long_run_exposure() * num_cells
        for num_cells in RING_CELL_COUNTS.values()
    ]
    triggers = [
        band_exposure(size, *band) * RING_CELL_COUNTS[ring]
        for size, band, ring in shape.triggers
    ]
    return np.array([baseline, *long_run, *triggers], float)
