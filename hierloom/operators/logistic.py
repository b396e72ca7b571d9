"""Logistic regression over examples that are made anew for every pass and never stored.

Newton's method needs about eight passes.  In each pass every partition adds up
its examples' share of the gradient and the curvature, a few hundred numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Turns a batch of stored rows into features and labels.
Labelled = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]
# The fit ends when no weight, for features of unit variance, moves by more.
TOLERANCE = 1e-5


@dataclass(frozen=True)
class LogisticModel:
    """The log odds of the positive class are ``intercept`` plus the weighted features."""

    intercept: float
    weights: tuple[float, ...]
    examples: int
    positives: int

    def log_odds(self, features: list[str]) -> Column:
        total = F.lit(self.intercept)
        for name, weight in zip(features, self.weights, strict=True):
            total = total + F.col(name) * F.lit(weight)
        return total


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _summed(rows: DataFrame, labelled: Labelled, share: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> list[np.ndarray]:
    """Per partition, the sum of ``share`` over its examples."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for features, labels in labelled(batch):
                part = share(features, labels)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tolist()], pa.list_(pa.float64()))})

    return [np.array(row["sums"]) for row in rows.mapInArrow(add, "sums array<double>").collect()]


def fit_logistic(rows: DataFrame, labelled: Labelled, width: int, penalty: float = 0.001, max_passes: int = 50) -> LogisticModel:
    """Fit on all examples that ``labelled`` makes of ``rows``, with an L2 penalty on the weights of standardised features.

    The ``width`` features must be whole numbers.  If all labels are equal, that label is certain.
    """
    def moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(y), y.sum()], x.sum(0), (x * x).sum(0)])

    # Whole numbers are summed exactly, so a feature that never varies has a variance of exactly 0.
    parts = [[int(value) for value in part] for part in _summed(rows, labelled, moments)]
    n, positives, *sums = (sum(column) for column in zip([0] * (2 + 2 * width), *parts, strict=True))
    if positives in (0, n):
        return LogisticModel(float("inf" if positives else "-inf"), (0.0,) * width, n, positives)
    mean = np.array([total / n for total in sums[:width]])
    variance = [(n * square - total * total) / (n * (n - 1)) for total, square in zip(sums[:width], sums[width:], strict=True)]
    scale = np.array([1 / v**0.5 if v else 0.0 for v in variance])

    def curvature(at: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        def share(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            z = np.column_stack([np.ones(len(x)), (x - mean) * scale])
            odds = z @ at
            p = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            loss = np.logaddexp(0, odds).sum() - odds[y].sum()
            return np.concatenate([[loss], z.T @ (p - y), (z.T @ (z * (p * (1 - p))[:, None])).ravel()])
        return share

    penalties = np.array([0.0] + [penalty] * width)
    at, best, step = np.array([np.log(positives / (n - positives))] + [0.0] * width), np.inf, np.zeros(width + 1)
    for _ in range(max_passes):
        total = sum(_summed(rows, labelled, curvature(at))) / n
        loss = total[0] + (penalties * at * at).sum() / 2
        if loss > best + 1e-12:
            # Too far: go back half of the way.
            step = step / 2
            at = at - step
            continue
        gradient, hessian = total[1:width + 2] + penalties * at, total[width + 2:].reshape(width + 1, width + 1)
        best, step = loss, -np.linalg.solve(hessian + np.diag(penalties), gradient)
        at = at + step
        if np.abs(step).max() < TOLERANCE:
            break
    weights = at[1:] * scale
    return LogisticModel(float(at[0] - weights @ mean), tuple(map(float, weights)), n, positives)
