"""Weekly forecast from a self-exciting (Hawkes) process discretized by grid cell and time step.

The expected count per cell and step is a constant background rate plus the events triggered by
recent nearby events, which can trigger further events. Background and triggered events each have
their own magnitude class distribution.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.classes import MAGNITUDE_CLASSES
from quakehouse.functions.geo import CELL
from quakehouse.functions.times import DAY, instant, add_micros
from quakehouse.learning import triggering
from quakehouse.learning.poisson import fit_weights
from quakehouse.learning.triggering import (
    CELLS_PER_DEGREE,
    DEFAULT_HYPERPARAMETERS,
    RING_CELL_COUNTS,
    SIZE_GROUPS,
    NUM_BACKGROUND_TERMS,
    STEP,
    ModelHyperparameters,
)
from quakehouse.operators.frames import create_local_df
from quakehouse.operators.reuse import materialize

HORIZON_STEPS = 7 * DAY // STEP

# Maximum fraction of any source's offspring that may fall outside its footprint stencil.
CASCADE_TOLERANCE = 1e-6

_EM_TOLERANCE = 1e-9
_MAX_EM_ITERATIONS = 1_000_000


@dataclass(frozen=True)
class SelfExcitingModel:
    """A fitted Hawkes process model.

    ``counts`` holds event counts per cell, magnitude class and ``age`` in steps before ``origin``,
    which is in epoch microseconds.
    ``class_mix`` holds the magnitude class proportions of background and triggered events.
    """

    counts: DataFrame
    origin: int
    shape: ModelHyperparameters
    catalog_steps: int
    weights: np.ndarray
    class_mix: np.ndarray

    @classmethod
    def fit(
        cls,
        events: DataFrame,
        origin: datetime | None = None,
        shape: ModelHyperparameters = DEFAULT_HYPERPARAMETERS,
    ) -> "SelfExcitingModel":
        """Fit by maximum likelihood to all valid events before ``origin``.

        ``origin`` defaults to just after the latest ingestion time, so future-dated events cannot
        shift it.
        """
        return cls.fit_until(events, _origin_micros(events, origin), shape)

    @classmethod
    def fit_until(
        cls, events: DataFrame, origin: int, shape: ModelHyperparameters
    ) -> "SelfExcitingModel":
        """Fit to the events before ``origin``, given in epoch microseconds."""
        counts = materialize(triggering.count_events(events, origin).where("age > 0"))
        calendar = triggering.Calendar.of(counts, shape)
        if not calendar.events.any():
            zero_weights = np.zeros(NUM_BACKGROUND_TERMS + len(shape.triggers))
            return cls(
                counts,
                origin,
                shape,
                1,
                zero_weights,
                np.zeros((2, len(MAGNITUDE_CLASSES))),
            )
        design_matrix = triggering.build_design_matrix(counts, calendar, shape)
        exposures = triggering.compute_exposures(counts, calendar, shape)
        weights = fit_weights(design_matrix, exposures, calendar.events.sum())
        class_mix = _fit_class_mixture(counts, design_matrix, weights)
        return cls(counts, origin, shape, len(calendar.observed), weights, class_mix)

    def offspring(self) -> dict[tuple[str, ...], float]:
        """Return an event's expected number of direct offspring in later steps, by size group."""
        return dict(
            zip(
                SIZE_GROUPS,
                (self._kernel().sum(axis=1) @ list(RING_CELL_COUNTS.values())).tolist(),
            )
        )

    def forecast(self) -> DataFrame:
        """Forecast next week's total and triggered event counts per cell and magnitude class."""
        counts = self.counts
        memory_steps = self.shape.memory_steps
        # Source terms for the forecast week. Source IDs match the order in ``_footprints``.
        cells = triggering.covered_cells(counts)
        baseline = cells.withColumns({"source": F.lit(0), "amount": F.lit(1.0)})
        long_run_rates = counts.groupBy(*CELL).agg(
            F.lit(1), F.sum("events") / self.catalog_steps
        )
        recent_counts = counts.where(F.col("age") <= memory_steps).select(
            *CELL, 1 + F.col("size") * memory_steps + F.col("age"), "events"
        )
        components = ("background", "triggered")
        totals = (
            baseline.union(long_run_rates)
            .union(recent_counts)
            .join(F.broadcast(self._footprint_table()), "source")
            .groupBy(
                (F.col("cell_lat") + F.col("north")).alias("cell_lat"),
                (F.col("cell_lon") + F.col("east")).alias("cell_lon"),
            )
            .agg(
                *[
                    F.sum(F.col("amount") * F.col(name)).alias(name)
                    for name in components
                ]
            )
        )
        background, triggered = map(F.col, components)
        class_forecasts = [
            F.struct(
                F.lit(name).alias("magnitude_category"),
                (background * background_share + triggered * triggered_share).alias(
                    "expected_events"
                ),
                (triggered * triggered_share).alias("expected_triggered"),
            )
            for name, background_share, triggered_share in zip(
                MAGNITUDE_CLASSES, *self.class_mix.tolist()
            )
        ]
        return totals.select(
            F.timestamp_micros(F.lit(self.origin)).alias("week_start"),
            F.lit(CELLS_PER_DEGREE).alias("cells_per_degree"),
            *CELL,
            F.inline(F.array(*class_forecasts)),
        ).where(F.col("expected_events") > 0)

    def _kernel(self) -> np.ndarray:
        """Return the triggering weights indexed by (size group, delay in steps - 1, ring)."""
        band_lengths = np.array(
            [last - first + 1 for first, last in self.shape.delay_bands], int
        )
        band_weights = self.weights[NUM_BACKGROUND_TERMS:].reshape(
            len(SIZE_GROUPS), len(band_lengths), len(RING_CELL_COUNTS)
        )
        return np.repeat(band_weights, band_lengths, axis=1)

    def _footprint_table(self) -> DataFrame:
        """Return the footprints as a DataFrame. The hyperparameters bound its row count."""
        footprints = np.stack(self._footprints(), axis=-1)
        radius = footprints.shape[1] // 2
        rows = [
            (source, north - radius, east - radius, *footprints[source, north, east])
            for source, north, east in np.argwhere(footprints.any(axis=-1)).tolist()
        ]
        schema = (
            "source BIGINT, north INT, east INT, background DOUBLE, triggered DOUBLE"
        )
        return create_local_df(self.counts.sparkSession, rows, schema)

    def _footprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute the week's background and triggered counts around one unit of each source.

        The model is translation invariant, so the full cascade is computed once on a stencil. The
        stencil grows until it captures all but ``CASCADE_TOLERANCE`` of every source's events,
        measured against totals from a non-spatial cascade. Triggering spreads at most one cell per
        step, so the radius never needs to exceed ``HORIZON_STEPS``.
        """
        ring_sizes = np.array(list(RING_CELL_COUNTS.values()))[:, None, None, None]
        totals = sum(self._cascade(0, lambda maps: ring_sizes * maps)).ravel()
        radius = 2
        while True:
            footprints = self._cascade(radius, _ring_sums)
            stencil_totals = sum(footprints).sum(axis=(1, 2))
            if (
                radius == HORIZON_STEPS
                or (stencil_totals >= (1 - CASCADE_TOLERANCE) * totals).all()
            ):
                return footprints
            radius = min(radius + radius // 2, HORIZON_STEPS)

    def _cascade(
        self, radius: int, ring_sums: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the background and triggered footprints on a stencil of the given radius.

        The sources are the baseline, the long-run rate, and one event per size group and age. The
        einsum axes are t (time), s (source), r (ring), n (north) and e (east).
        """
        ages = range(self.shape.memory_steps)
        kernel = np.pad(self._kernel(), ((0, 0), (0, HORIZON_STEPS), (0, 0)))
        group_membership = np.array(
            [[name in group for group in SIZE_GROUPS] for name in MAGNITUDE_CLASSES]
        )
        mean_kernels = np.tensordot(self.class_mix @ group_membership, kernel, 1)

        background_weights = [
            [self.weights[0], 0],
            self.weights[1:NUM_BACKGROUND_TERMS],
        ]
        direct_rates = [
            np.tile(weights, (HORIZON_STEPS, 1)) for weights in background_weights
        ] + [
            group_kernel[age : age + HORIZON_STEPS]
            for group_kernel in kernel
            for age in ages
        ]
        unit_impulse = np.pad([[1.0]], radius)[None]
        background = np.einsum(
            "str,rne->tsne", direct_rates, ring_sums(unit_impulse)[:, 0]
        )
        triggered = background.copy()
        background[:, len(background_weights) :] = triggered[
            :, : len(background_weights)
        ] = 0

        for step in range(1, HORIZON_STEPS):
            for parents, mean_kernel in zip((background, triggered), mean_kernels):
                delay_weights = mean_kernel[: HORIZON_STEPS - step]
                ring_totals = ring_sums(parents[step - 1])
                triggered[step:] += np.einsum(
                    "tr,rsne->tsne", delay_weights, ring_totals
                )
        return background.sum(axis=0), triggered.sum(axis=0)


def backtest(
    events: DataFrame,
    end: datetime | None = None,
    shape: ModelHyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Forecast the week before ``end`` from earlier events and score each magnitude class.

    ``gain_per_event`` is the mean log ratio of the forecast rate in each observed event's cell to a
    uniform forecast with the same total. ``unforecast_events`` counts events where none were expected.
    """
    origin = _origin_micros(events, end) - HORIZON_STEPS * STEP
    join_keys = [*CELL, "magnitude_category"]
    holdout_counts = triggering.count_events(events, origin).where(
        F.col("age").between(1 - HORIZON_STEPS, 0)
    )
    observed_counts = holdout_counts.groupBy(*join_keys).agg(
        F.sum("events").alias("events")
    )
    forecast = SelfExcitingModel.fit_until(events, origin, shape).forecast()

    expected = F.col("expected_events")
    observed = F.coalesce("events", F.lit(0))
    covered_count = F.sum(F.when(expected.isNotNull(), observed).otherwise(0))
    gain = F.try_divide(F.sum(observed * F.log(expected)), covered_count) - F.log(
        F.avg(expected)
    )
    return (
        forecast.join(observed_counts, join_keys, "full")
        .groupBy(
            F.timestamp_micros(F.lit(origin)).alias("week_start"), "magnitude_category"
        )
        .agg(
            F.coalesce(F.sum(expected), F.lit(0.0)).alias("expected_events"),
            F.sum(observed).alias("observed_events"),
            (F.sum(observed) - covered_count).alias("unforecast_events"),
            gain.alias("gain_per_event"),
        )
    )


def _origin_micros(events: DataFrame, origin: datetime | None) -> int:
    origin_ts = instant(origin) if origin else add_micros(F.max("ingestion_time"), 1)
    return events.agg(F.unix_micros(origin_ts)).first()[0] or 0


def _ring_sums(maps: np.ndarray) -> np.ndarray:
    """Return each cell's value and the sum of its eight neighbours, for a stack of grids."""
    padded = np.pad(maps, ((0, 0), (1, 1), (1, 1)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, (3, 3), axis=(1, 2))
    return np.stack([maps, np.maximum(windows.sum(axis=(-2, -1)) - maps, 0)])


def _fit_class_mixture(
    counts: DataFrame, design_matrix: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Estimate background and triggered class proportions by expectation maximization.

    EM runs on counts grouped by class and triggering probability, rounded to the nearest percent.
    """
    weighted_terms = F.zip_with(
        "terms", F.lit(weights.tolist()), lambda term, weight: term * weight
    )

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    triggered_prob = F.round(
        1
        - array_sum(F.slice(weighted_terms, 1, NUM_BACKGROUND_TERMS))
        / array_sum(weighted_terms),
        2,
    )
    binned_counts = (
        counts.join(
            design_matrix.select(*CELL, "age", triggered_prob.alias("chance")),
            [*CELL, "age"],
        )
        .groupBy("chance")
        .pivot("magnitude_category", list(MAGNITUDE_CLASSES))
        .sum("events")
        .fillna(0)
    )
    table = np.array(binned_counts.collect())
    prior = np.array([1 - table[:, :1], table[:, :1]])
    events = table[:, 1:]
    overall_mix = events.sum(axis=0) / events.sum()
    class_mix = np.array([overall_mix, overall_mix])
    for _ in range(_MAX_EM_ITERATIONS):
        joint = prior * class_mix[:, None]
        previous_mix = class_mix
        # Smooth with one pseudo-count of the overall mix so that an empty component stays defined.
        class_mix = (events * joint / np.maximum(joint.sum(axis=0), 1e-300)).sum(
            axis=1
        ) + overall_mix
        class_mix /= class_mix.sum(axis=1, keepdims=True)
        if np.abs(class_mix - previous_mix).max() < _EM_TOLERANCE:
            return class_mix
    raise ArithmeticError(
        f"The class shares have not converged in {_MAX_EM_ITERATIONS} steps."
    )
