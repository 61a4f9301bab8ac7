"""Logistic regression by Newton steps; each step is one aggregation over all rows.

Only sums reach the driver: the gradient and the curvature of the loss, as many numbers
as there are pairs of features.  A small ridge penalty on the weights (not on the
constant) keeps them finite where features separate the outcomes; the fitted loss is
never above that of the constant alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE = 1e-4
MAX_STEPS = 50
# Fitting ends when a step lowers the mean loss by less than this.
TOLERANCE = 1e-9


def score(features: list[Column], weights: list[float]) -> Column:
    """The probability for the given features; the last weight is the constant."""
    total = F.lit(float(weights[-1]))
    for x, w in zip(features, weights, strict=False):
        total = total + x * float(w)
    return 1 / (1 + F.exp(-total))


@dataclass
class LogisticModel:
    """``probability`` of a positive outcome for rows that have ``columns``; ``loss`` is the mean log loss."""

    columns: list[str]
    means: list[float]
    scales: list[float]
    weights: list[float]
    loss: float

    @property
    def features(self) -> list[Column]:
        return [scaled(c, m, s) for c, m, s in zip(self.columns, self.means, self.scales, strict=True)]

    @property
    def probability(self) -> Column:
        return score(self.features, self.weights)


def scaled(column: str, mean: float, scale: float) -> Column:
    return (F.col(column) - float(mean)) / float(scale)


def fit_logistic(rows: DataFrame, columns: list[str], outcome: str) -> LogisticModel | float | None:
    """Fit ``outcome`` (true or false) on numeric ``columns`` without nulls.

    Returns the common outcome, 0.0 or 1.0, if all rows ended alike, and None without rows.
    ``rows`` is read once per step and should be stored.
    """
    y = F.col(outcome).cast("double")
    first = rows.agg(F.count(F.lit(1)), F.avg(y), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    n, share, k = first[0], first[1], len(columns)
    if not n:
        return None
    if share in (0.0, 1.0):
        return share
    means, scales = list(first[2:2 + k]), [s or 1.0 for s in first[2 + k:]]
    x = [*(scaled(c, m, s) for c, m, s in zip(columns, means, scales, strict=True)), F.lit(1.0)]
    base = rows.select(y.alias("y"), F.array(*x).alias("x"))

    def state(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Penalised mean loss, its gradient and its curvature."""
        total = F.aggregate(F.zip_with("x", F.array(*[F.lit(float(w)) for w in weights]), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        at = base.withColumn("z", total).withColumn("p", 1 / (1 + F.exp(-F.col("z"))))
        # log(1 + e^z) - y z, without overflow.
        loss = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col("y") * F.col("z")
        upper = [(i, j) for i in range(k + 1) for j in range(i, k + 1)]
        sums = at.agg(F.avg(loss), *[F.avg(F.col("x")[i] * (F.col("p") - F.col("y"))) for i in range(k + 1)],
                      *[F.avg(F.col("x")[i] * F.col("x")[j] * F.col("p") * (1 - F.col("p"))) for i, j in upper]).first()
        penalty = RIDGE * np.append(np.ones(k), 0.0)
        curve = np.zeros((k + 1, k + 1))
        for (i, j), v in zip(upper, sums[k + 2:], strict=True):
            curve[i, j] = curve[j, i] = v
        return (sums[0] + (penalty * weights ** 2).sum() / 2, np.array(sums[1:k + 2]) + penalty * weights, curve + np.diag(penalty))

    weights = np.append(np.zeros(k), math.log(share / (1 - share)))
    loss, slope, curve = state(weights)
    for _ in range(MAX_STEPS):
        step, size = np.linalg.lstsq(curve, slope, rcond=None)[0], 1.0
        after = state(weights - step)
        while not after[0] <= loss and size > 1e-3:
            size /= 2
            after = state(weights - size * step)
        if not after[0] < loss - TOLERANCE:
            break
        weights = weights - size * step
        loss, slope, curve = after
    plain = loss - RIDGE * float((weights[:-1] ** 2).sum()) / 2
    return LogisticModel(columns, means, scales, weights.tolist(), plain)
