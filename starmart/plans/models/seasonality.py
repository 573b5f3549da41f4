"""Model expected invoice counts as the product of a branch's base rate, a weekday factor and a month factor."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import collect_map
from starmart.functions.literals import numbers
from starmart.plans.star import Star
from starmart.sources.scratch import Scratch

WEEKDAYS, MONTHS = 7, 12
NUM_SEASONS = WEEKDAYS * MONTHS
# A season is a (weekday, month) pair. Each row one-hot encodes a season's weekday and month.
SEASON_DESIGN_MATRIX = np.hstack(
    [
        np.repeat(np.eye(WEEKDAYS), MONTHS, axis=0),
        np.tile(np.eye(MONTHS), (WEEKDAYS, 1)),
    ]
)

_MAX_ITERATIONS = 200
# Convergence is quadratic near the optimum, so a step this small leaves an error far below 1e-9.
_CONVERGENCE_TOLERANCE = 3e-6


def season_index(date: Column) -> Column:
    """Return the date's zero-based season index."""
    return F.weekday(date) * MONTHS + F.month(date) - 1


def maximise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]],
    num_params: int,
) -> np.ndarray:
    """Maximise a concave function with damped Newton steps. ``objective`` returns value, gradient and negated Hessian."""
    params = np.zeros(num_params)
    value, gradient, neg_hessian = objective(params)
    damping = 1.0
    for _ in range(_MAX_ITERATIONS):
        # Drop near-singular directions, such as shifting all weekdays equally, to avoid amplifying rounding noise.
        eigenvalues, eigenvectors = np.linalg.eigh(neg_hessian)
        is_nonzero = eigenvalues > max(eigenvalues.max(), 1.0) * 1e-11
        step = eigenvectors[:, is_nonzero] @ (
            eigenvectors[:, is_nonzero].T @ gradient / eigenvalues[is_nonzero]
        )
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            return params + step
        damped_step = damping * step / max(np.abs(step).max() / 4, 1.0)
        trial = objective(params + damped_step)
        if trial[0] >= value - 1e-12 * abs(value):
            params, (value, gradient, neg_hessian), damping = (
                params + damped_step,
                trial,
                1.0,
            )
        else:
            damping /= 2
    raise ArithmeticError(f"the fit did not settle in {_MAX_ITERATIONS} steps")


def _branch_likelihood_terms(
    day_counts: np.ndarray, invoice_counts: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Return the Poisson log-likelihood, gradient and negated Hessian as a flat array, with base rates profiled out."""
    log_factors = SEASON_DESIGN_MATRIX @ effects
    weights = day_counts * np.exp(log_factors)
    totals = invoice_counts.sum(axis=1)
    shares = weights / weights.sum(axis=1, keepdims=True)
    expected = totals @ shares
    marginals = shares @ SEASON_DESIGN_MATRIX
    log_likelihood = invoice_counts.sum(axis=0) @ log_factors - totals @ np.log(
        weights.sum(axis=1)
    )
    gradient = (invoice_counts.sum(axis=0) - expected) @ SEASON_DESIGN_MATRIX
    neg_hessian = (SEASON_DESIGN_MATRIX.T * expected) @ SEASON_DESIGN_MATRIX - (
        marginals.T * totals
    ) @ marginals
    return np.concatenate([[log_likelihood], gradient, neg_hessian.ravel()])


def fit_season_factors(branch_days: DataFrame, scratch: Scratch) -> np.ndarray:
    """Fit a factor per season so that expected and actual invoice totals match by branch, by weekday and by month.

    Branch base rates follow from the 19 calendar effects, so only those effects are optimised, regardless of the number
    of branches. Each Newton iteration scans one row per branch, and a few iterations reach full precision.
    """
    season_counts = branch_days.groupBy(
        "branch_id", season_index(F.col("full_date")).alias("season")
    ).agg(F.array(F.count("*"), F.sum("invoices")).alias("figures"))
    sparse = season_counts.groupBy("branch_id").agg(
        collect_map("season", "figures").alias("cells")
    )
    seasons = F.sequence(F.lit(0), F.lit(NUM_SEASONS - 1))
    dense = F.transform(
        seasons,
        lambda season: F.coalesce(F.try_element_at("cells", season), F.lit([0, 0])),
    )
    branch_vectors = scratch.keep(sparse.select(F.flatten(dense).alias("figures")))
    num_params = WEEKDAYS + MONTHS

    def objective(effects: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms = np.zeros(1 + num_params + num_params * num_params)
            for batch in batches:
                counts = (
                    batch["figures"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, NUM_SEASONS, 2)
                    .astype(float)
                )
                terms += _branch_likelihood_terms(
                    counts[..., 0], counts[..., 1], effects
                )
            yield pa.record_batch({"terms": [terms]})

        partial_sums = branch_vectors.mapInArrow(
            aggregate_partition, "terms array<double>"
        ).collect()
        terms = sum(
            (np.array(row.terms) for row in partial_sums),
            np.zeros(1 + num_params + num_params * num_params),
        )
        return (
            terms[0],
            terms[1 : 1 + num_params],
            terms[1 + num_params :].reshape(num_params, num_params),
        )

    return np.exp(SEASON_DESIGN_MATRIX @ maximise(objective, num_params))


def expected_invoices(star: Star) -> DataFrame:
    """Return actual and expected invoice counts per branch and trading day."""
    scratch = Scratch(star.fact.sparkSession)
    branch_days = scratch.keep(star.branch_days().drop("total_sales"))
    factor = numbers(fit_season_factors(branch_days, scratch))[
        season_index(F.col("full_date"))
    ]
    window = Window.partitionBy("branch_id")
    return branch_days.withColumn(
        "expected_invoices",
        factor * F.sum("invoices").over(window) / F.sum(factor).over(window),
    )
