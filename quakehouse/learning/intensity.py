"""Linear regression of an earthquake's felt intensity on its magnitude and log depth."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.classes import is_valid_depth
from quakehouse.functions.text import felt_entries

# Predictors are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12


def build_intensity_examples(events: DataFrame) -> DataFrame:
    """Return events with a valid magnitude and depth, with their max reported intensity, if any."""
    return events.where(
        F.col("magnitude_valid") & is_valid_depth(F.col("depth_km"))
    ).select(
        "event_id",
        "event_datetime",
        "magnitude",
        F.log10("depth_km").alias("log_depth"),
        F.array_max(felt_entries(F.col("dirasakan"))["intensity"]).alias(
            "observed_intensity"
        ),
    )


@dataclass(frozen=True)
class IntensityModel:
    """Least-squares coefficients; all ``None`` if the fit is underdetermined."""

    intercept: float | None = None
    per_magnitude: float | None = None
    per_log_depth: float | None = None

    @classmethod
    def fit(cls, examples: DataFrame) -> "IntensityModel":
        """Solve the normal equations exactly, using means and covariances from a single scan."""
        observed = F.col("observed_intensity")
        x, y = (
            F.when(observed.isNotNull(), F.col(name))
            for name in ("magnitude", "log_depth")
        )
        pairs = ((x, x), (x, y), (y, y), (x, observed), (y, observed))
        predictors_vary, means, var_x, cov_xy, var_y, *label_covariances = examples.agg(
            (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)),
            F.array(F.avg(observed), F.avg(x), F.avg(y)),
            *[F.covar_pop(*pair) for pair in pairs],
        ).first()
        if (
            not predictors_vary
            or var_x * var_y - cov_xy * cov_xy
            <= _COLLINEARITY_TOLERANCE * var_x * var_y
        ):
            return cls()
        slopes = np.linalg.solve([[var_x, cov_xy], [cov_xy, var_y]], label_covariances)
        return cls(float(means[0] - slopes @ means[1:]), *slopes.tolist())

    def prediction(self) -> Column:
        """Return the predicted intensity, without rounding or clipping to the intensity scale."""
        intercept, magnitude_coef, log_depth_coef = (
            F.lit(value).cast("double") for value in vars(self).values()
        )
        return (
            intercept
            + magnitude_coef * F.col("magnitude")
            + log_depth_coef * F.col("log_depth")
        )

    def error(self, examples: DataFrame) -> float | None:
        """Return the RMSE over the examples that have an observed intensity."""
        residual = self.prediction() - F.col("observed_intensity")
        return examples.agg(F.sqrt(F.avg(residual**2))).first()[0]
