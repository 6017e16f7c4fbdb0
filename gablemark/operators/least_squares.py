"""Exact least squares for a small number of terms, computed in a single aggregation."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LeastSquaresFit(NamedTuple):
    """The fitted coefficients by term (empty for empty input) and the input row count."""

    coefficients: dict[str, float]
    rows: int


def fit_least_squares(
    df: DataFrame,
    terms: Mapping[str, Column],
    target: Column,
    weight: Column | None = None,
) -> LeastSquaresFit:
    """Fit `target` as a linear combination of the non-null `terms`, without regularization.

    Only the Gram matrix is collected to the driver. If constant or collinear terms make the solution non-unique,
    this returns one of the optimal solutions instead of failing or approximating.
    """
    count, gram = compute_gram_matrix(df, [*terms.values(), target], weight)
    if not count:
        return LeastSquaresFit({}, 0)
    # Normalize the terms so that a single threshold distinguishes collinear terms from those with small values.
    scale = np.sqrt(np.diag(gram)[:-1])
    scale[scale == 0] = 1
    solution = np.linalg.lstsq(
        gram[:-1, :-1] / np.outer(scale, scale), gram[:-1, -1] / scale, rcond=1e-12
    )[0]
    return LeastSquaresFit(dict(zip(terms, (solution / scale).tolist())), count)


def compute_gram_matrix(
    df: DataFrame, columns: Sequence[Column], weight: Column | None = None
) -> tuple[int, np.ndarray]:
    """Return the row count and the weighted Gram matrix (sums of pairwise products) of the non-null `columns`."""
    names = [f"_x{index}" for index in range(len(columns))]
    values = (value.cast("double").alias(name) for name, value in zip(names, columns))
    weighted_df = df.select(
        *values, (F.lit(1.0) if weight is None else weight).alias("_weight")
    )
    products = (
        f"coalesce(sum(_weight * {a} * {b}), 0)"
        for a, b in combinations_with_replacement(names, 2)
    )
    count, *sums = weighted_df.selectExpr("count(*)", *products).first()
    gram = np.zeros((len(names), len(names)))
    gram[np.triu_indices(len(names))] = sums
    return count, gram + np.triu(gram, 1).T
