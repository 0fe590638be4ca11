"""Predict depth from location using the median of the finest grid cell with enough known depths."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.classes import depth_category
from quakehouse.functions.geo import CELL, EARTH_RADIUS_KM, grid_cell
from quakehouse.operators.reuse import materialize

# Grid resolutions in cells per degree, finest first. The finest has about a million cells globally.
CELL_SIZES_DEGREES = (4.0, 1.0, 0.25)
MIN_EVENTS_PER_CELL = 7


@dataclass(frozen=True)
class DepthModel:
    """Per-cell and global median depths, with the depth range of the training data."""

    cell_medians: DataFrame
    median: float | None
    shallowest: float | None
    deepest: float | None

    @classmethod
    def fit(cls, training_events: DataFrame) -> "DepthModel":
        """Fit the model on events with coordinates and a valid depth.

        Depths are first aggregated into 1 km bins, so computing a median uses bounded memory even
        when one cell contains most of the catalog.
        """
        depth = F.col("depth_km")
        histogram = materialize(
            training_events.withColumn(
                "level", F.explode(F.lit(list(CELL_SIZES_DEGREES)))
            )
            .groupBy(
                "level",
                *grid_cell(F.col("level")),
                F.rint(F.least(depth, F.lit(EARTH_RADIUS_KM))).alias("km"),
            )
            .agg(
                F.count("*").alias("events"),
                F.min(depth).alias("low"),
                F.max(depth).alias("high"),
            )
        )
        median = F.percentile("km", 0.5, F.col("events")).alias("median")
        cell_medians = (
            histogram.groupBy("level", *CELL)
            .agg(median, F.sum("events").alias("events"))
            .where(F.col("events") >= MIN_EVENTS_PER_CELL)
        )
        coarsest_histogram = histogram.where(F.col("level") == CELL_SIZES_DEGREES[-1])
        return cls(
            cell_medians,
            *coarsest_histogram.agg(median, F.min("low"), F.max("high")).first(),
        )

    def predict(self, events: DataFrame) -> DataFrame:
        """Add ``predicted_depth_km`` and ``predicted_category``; null without training data.

        The medians are broadcast because their count per level is bounded by the global grid size.
        """
        joined, median_cols = events, []
        for i, level in enumerate(CELL_SIZES_DEGREES):
            median_cols.append(f"_median_{i}")
            medians = self.cell_medians.where(F.col("level") == level).select(
                *CELL, F.col("median").alias(median_cols[-1])
            )
            joined = joined.select("*", *grid_cell(level))
            joined = joined.join(F.broadcast(medians), list(CELL), "left").drop(*CELL)
        estimate = F.coalesce(*median_cols, _double_literal(self.median))
        clamped_estimate = F.least(
            F.greatest(estimate, _double_literal(self.shallowest)),
            _double_literal(self.deepest),
        )
        depth = F.col("predicted_depth_km")
        return (
            joined.withColumn("predicted_depth_km", clamped_estimate)
            .withColumn(
                "predicted_category", F.when(depth.isNotNull(), depth_category(depth))
            )
            .drop(*median_cols)
        )

    def errors(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return the mean absolute error of the model and of a global-median baseline."""
        estimates = {
            "model": F.col("predicted_depth_km"),
            "median": _double_literal(self.median),
        }
        mae_exprs = [
            F.avg(F.abs(F.col("depth_km") - estimate)).alias(name)
            for name, estimate in estimates.items()
        ]
        return predictions.agg(*mae_exprs).first().asDict()


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")
