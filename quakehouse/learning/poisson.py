"""Poisson regression in which the rate is a sum of non-negative terms with non-negative weights."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SWEEPS_PER_STEP = 100

# The fit has converged when a step's log-likelihood gain per event falls below this threshold.
_TOLERANCE = 1e-4


def fit_weights(
    design_matrix: DataFrame,
    exposures: np.ndarray,
    total_events: int,
    max_steps: int = 200,
) -> np.ndarray:
    """Fit maximum likelihood weights by Newton's method, scanning the design matrix once per step.

    ``design_matrix`` has the columns ``events`` and ``terms`` (an array), and only needs rows with
    events. Zero-count rows are covered by ``exposures``, the sum of each term over all rows. Raises
    ``ArithmeticError`` if the fit does not converge within ``max_steps``.
    """
    active_terms = np.flatnonzero(exposures)
    weights = np.zeros(len(exposures))
    weights[active_terms] = total_events / len(active_terms) / exposures[active_terms]
    for _ in range(max_steps):
        log_rate_gradient, neg_hessian = _compute_derivatives(design_matrix, weights)
        gradient = log_rate_gradient - exposures
        # Run coordinate descent on the quadratic approximation. A weight can shrink by at most a
        # factor of 10 per step, which keeps every rate positive.
        delta = np.zeros(len(weights))
        for term in np.tile(active_terms, _SWEEPS_PER_STEP):
            slope = gradient[term] - neg_hessian[term] @ delta
            curvature = neg_hessian[term, term]
            delta[term] = max(
                delta[term] + slope / curvature if curvature else -np.inf,
                -0.9 * weights[term],
            )
        weights += delta
        if gradient @ delta < _TOLERANCE * total_events:
            return weights
    raise ArithmeticError(f"The Poisson fit has not converged in {max_steps} steps.")


def _compute_derivatives(
    design_matrix: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of the sum of ``events * log(rate)``."""
    num_terms = len(weights)

    def compute_partial_sums(batches):
        sums = np.zeros((num_terms + 1, num_terms))
        for batch in batches:
            event_counts = batch["events"].to_numpy()
            terms = batch["terms"].flatten().to_numpy().reshape(-1, num_terms)
            scaled_terms = terms / (terms @ weights)[:, None]
            sums += np.vstack(
                [
                    event_counts @ scaled_terms,
                    scaled_terms.T * event_counts @ scaled_terms,
                ]
            )
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = design_matrix.select("events", "terms").mapInArrow(
        compute_partial_sums, "entry BIGINT, value DOUBLE"
    )
    entries = sorted(partial_sums.groupBy("entry").agg(F.sum("value")).collect())
    sums = np.array([value for _, value in entries]).reshape(num_terms + 1, num_terms)
    return sums[0], sums[1:]
