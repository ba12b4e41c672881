"""Least squares from per-group moments: one aggregation, then small matrices.

Counts, means and covariances of each group are all that a linear fit needs.  Moments of several groups
combine exactly, so the fit without any one group, and its error on that group, need no further pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Row count, column means and sums of centred products of the columns."""

    n: int
    means: np.ndarray
    products: np.ndarray

    def select(self, columns: Sequence[int]) -> Moments:
        return Moments(self.n, self.means[list(columns)], self.products[np.ix_(columns, columns)])


def grouped_moments(rows: DataFrame, group: str, columns: Sequence[str]) -> dict[object, Moments]:
    """The moments of ``columns`` in each group, from one aggregation; there must be few groups."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    found = rows.groupBy(group).agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"mean{i}") for i, c in enumerate(columns)], *[F.covar_pop(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]
    )
    out = {}
    for row in found.collect():
        products = np.zeros((len(columns), len(columns)))
        for i, j in pairs:
            products[i, j] = products[j, i] = row["n"] * row[f"c{i}_{j}"]
        out[row[group]] = Moments(row["n"], np.array([row[f"mean{i}"] for i in range(len(columns))]), products)
    return out


def combined(parts: Iterable[Moments]) -> Moments | None:
    """The moments of all rows together; None without rows."""
    total = None
    for part in parts:
        if total is None:
            total = part
            continue
        n, apart = total.n + part.n, part.means - total.means
        shift = np.outer(apart, apart) * (total.n * part.n / n)
        total = Moments(n, total.means + apart * (part.n / n), total.products + part.products + shift)
    return total


@dataclass(frozen=True)
class LinearFit:
    """target = intercept + weights . features, with the least sum of squared errors."""

    intercept: float
    weights: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> LinearFit:
        """Fit the last column by the others; among equally good formulas the one with the smallest scaled weights."""
        scale = np.sqrt(np.diag(moments.products)[:-1])
        scale[scale == 0] = 1
        weights = np.linalg.lstsq(moments.products[:-1, :-1] / np.outer(scale, scale), moments.products[:-1, -1] / scale, rcond=1e-11)[0] / scale
        return cls(float(moments.means[-1] - weights @ moments.means[:-1]), weights)

    def mean_squared_error(self, moments: Moments) -> float:
        """The mean squared error on rows of which only the moments are known."""
        signed = np.append(-self.weights, 1.0)
        return float(max(signed @ moments.products @ signed, 0.0) / moments.n + (signed @ moments.means - self.intercept) ** 2)
