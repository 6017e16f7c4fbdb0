"""Iterative proportional fitting: multiplicative rates, with one factor per dimension, that match marginal totals."""

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gablemark.sources.tables import create_small_dataframe
from gablemark.storage.scratch import materialize

TOLERANCE = 1e-11
MAX_STEPS = 500

_SWEEPS_PER_STEP = 50
_ANDERSON_HISTORY_SIZE = 8


class ConvergenceError(ArithmeticError):
    """The fit did not converge within the maximum number of iterations."""


def fit_balanced_rates(
    cells: DataFrame, major_dim: str, minor_dims: Sequence[str]
) -> DataFrame:
    """Add `rate` to `cells`, which has one row per combination of dimensions and a positive `exposure` and `total`.

    For every level of every dimension, exposure times rate sums to the marginal total. The major dimension may
    have any cardinality: its factors are derived from the others and only computed in Spark. Each iteration
    collects one aggregate per combination of the minor dimensions, whose factors are the model's parameters.
    """
    cells = materialize(cells.withColumn("_name", F.to_json(F.struct(*minor_dims))))
    combinations = (
        cells.groupBy("_name", *minor_dims)
        .agg(F.sum("total").alias("total"))
        .orderBy("_name")
        .collect()
    )
    names = [row["_name"] for row in combinations]
    combination_ids = create_small_dataframe(
        cells.sparkSession, enumerate(names), "_combination int, _name string"
    )
    indexed_cells = materialize(cells.join(combination_ids, "_name").drop("_name"))
    return _fit_minor_factors(indexed_cells, major_dim, minor_dims, combinations).drop(
        "_combination"
    )


def _fit_minor_factors(
    df: DataFrame, major_dim: str, minor_dims: Sequence[str], combinations: list[Row]
) -> DataFrame:
    totals = np.array([row["total"] for row in combinations])
    levels = [
        np.unique([repr(row[dim]) for row in combinations], return_inverse=True)[1]
        for dim in minor_dims
    ]

    def with_rates(log_factors: np.ndarray) -> DataFrame:
        factors = F.from_json(
            F.lit(json.dumps(np.exp(log_factors).tolist())), "array<double>"
        )
        factor = factors[F.col("_combination")]
        # Window partitions are bounded: each level of the major dimension has at most one cell per combination.
        window = Window.partitionBy(major_dim)
        major_factor = F.sum("total").over(window) / F.sum(
            factor * F.col("exposure")
        ).over(window)
        return df.withColumn("rate", factor * major_factor)

    def estimate(log_factors: np.ndarray) -> tuple[np.ndarray, float]:
        measures = F.expr(
            "struct(sum(rate * exposure) AS estimate, sum(total * ln(rate)) AS fit)"
        )
        sums = dict(
            with_rates(log_factors).groupBy("_combination").agg(measures).collect()
        )
        return np.array([sums[index].estimate for index in sorted(sums)]), sum(
            row.fit for row in sums.values()
        )

    return with_rates(_solve_log_factors(estimate, totals, levels))


def _solve_log_factors(
    estimate: Callable[[np.ndarray], tuple[np.ndarray, float]],
    totals: np.ndarray,
    levels: list[np.ndarray],
) -> np.ndarray:
    """Solve for each combination's log factor so that estimates sum to `totals` within each dimension's `levels`.

    `estimate` also returns the log-likelihood, which plain rescaling never decreases. If an extrapolated step
    decreases it, the solver falls back to the plain step.
    """
    log_factors = np.zeros(len(totals))
    history = []
    best_loglik = -np.inf
    for _ in range(MAX_STEPS):
        estimates, loglik = estimate(log_factors)
        if (
            len(history) > 1
            and loglik < best_loglik
            and not math.isclose(loglik, best_loglik, rel_tol=1e-13)
        ):
            log_factors = history[-1][0]
            history = history[-1:]
            continue
        rescaled = estimates
        for level in levels * _SWEEPS_PER_STEP:
            rescaled = (
                rescaled
                * (np.bincount(level, totals) / np.bincount(level, rescaled))[level]
            )
        correction = np.log(rescaled / estimates)
        if np.all(np.abs(correction) < TOLERANCE):
            return log_factors
        history = [
            *history[-_ANDERSON_HISTORY_SIZE:],
            (log_factors + correction, correction),
        ]
        best_loglik = loglik
        log_factors = _anderson_extrapolate(history)
    raise ConvergenceError(f"No balance after {MAX_STEPS} steps")


def _anderson_extrapolate(history: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Combine recent iterates to minimize the residual (Anderson acceleration). This avoids most Spark passes."""
    iterates, corrections = (np.array(column) for column in zip(*history))
    weights = np.linalg.lstsq(
        np.diff(corrections, axis=0).T, corrections[-1], rcond=1e-10
    )[0]
    step = weights @ np.diff(iterates, axis=0)
    return iterates[-1] - step / max(1.0, np.abs(step).max())
