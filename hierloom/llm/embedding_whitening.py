"""Whitening of embeddings by a spectral divide and conquer.

The covariance is split by a shift into the subspaces of its greater and lesser
eigenvalues.  The polar factor of the shifted matrix, found by the QR-based dynamically
weighted Halley iteration, is the matrix sign, and from it follow the projectors on
both.  Each half is split again until every component stands alone.  The small matrix
of components then goes to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.llm.storage import packed, unpacked

# Entries are taken as whole multiples of 1 / SCALE, so that sums stay exact whatever their order.
SCALE = 1024


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its sign, which turns each eigenvalue into 1 or -1."""
    size = len(a)
    x = a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x), 1)
    except np.linalg.LinAlgError:
        low = 0.0
    low = max(low, 1e-17)
    while True:
        # The weights that lift the least singular value, low, furthest towards one.
        root = np.sqrt(1 + np.cbrt(4 * (1 - low**2) / low**4))
        one = root + np.sqrt(8 - 4 * (root**2 - 1) + 8 * (2 - low**2) / (low**2 * root)) / 2
        two = (one - 1) ** 2 / 4
        three = one + two - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(three) * x, np.eye(size)]))
        stepped = two / three * x + (one - two / three) / np.sqrt(three) * q[:size] @ q[size:].T
        stepped = (stepped + stepped.T) / 2
        low = min(low * (one + two * low**2) / (1 + three * low**2), 1.0)
        if np.linalg.norm(stepped - x) <= 1e-14 * size:
            return stepped
        x = stepped


def eigen_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a symmetric matrix, greatest first."""
    tiny = 4e-16 * np.linalg.norm(a)
    values, vectors, open_parts = [], [], [np.eye(len(a))]
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        halves = _halves(part, tiny) if len(part) > 1 else None
        if halves is None:
            values.extend(np.diag(part))
            vectors.append(basis)
        else:
            open_parts += [basis @ half for half in halves]
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.hstack(vectors)[:, order]


def _halves(part: np.ndarray, tiny: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the subspaces with eigenvalues above and below a shift; None if all eigenvalues are one."""
    size = len(part)
    centred = part - np.trace(part) / size * np.eye(size)
    spread = np.linalg.norm(centred) / np.sqrt(size)
    if spread <= tiny:
        return None
    # The mean always has eigenvalues on both sides.  Beside it are shifts for the case that it is one itself.
    for shift in (0, 1e-3, -1e-3, 1e-2, -1e-2, 0.1, -0.1, 0.5, -0.5):
        sign = polar_factor(centred - shift * spread * np.eye(size))
        above = round((np.trace(sign) + size) / 2)
        if 0 < above < size and np.linalg.norm(sign @ sign - np.eye(size)) < 1e-8:
            projector = (sign + np.eye(size)) / 2
            start, _ = np.linalg.qr(projector @ np.random.default_rng(above).normal(size=(size, above)))
            basis, _ = np.linalg.qr(projector @ start, mode="complete")
            return basis[:, :above], basis[:, above:]
    return None


def _steps(vectors: pa.Array) -> np.ndarray:
    """One row per vector, its entries as whole multiples of 1 / SCALE, rounded down."""
    return np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(len(vectors), -1)


def _moments(vectors: DataFrame, width: int, read: Callable[[pa.Array], np.ndarray]) -> tuple[int, np.ndarray, np.ndarray]:
    """(rows, sums, sums of products) of what ``read`` makes of the only column; one small matrix per task is shuffled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            values = np.hstack([np.ones((len(batch), 1)), read(batch.column(0))]) if len(batch) else np.zeros((0, width + 1))
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    total = np.zeros((width + 1) ** 2)
    for cell, value in vectors.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    total = total.reshape(width + 1, width + 1)
    return int(total[0, 0]), total[0, 1:], total[1:, 1:]


def usable(vector: Column | str) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whiten(vectors: DataFrame, column: str = "embedding", keep: int = 8) -> DataFrame:
    """The usable rows of ``vectors`` with their first ``keep`` principal components, scaled to unit variance.

    Rows whose vector is NULL, empty or holds a NULL or non-finite entry are dropped, as
    are those whose length isn't the most common one (the greater of two).  The others are
    all used for the fit.  Adds: n, the number of rows; deviation, the exact squared
    distance from the mean, in steps of 1 / SCALE, times n squared (NULL beyond 64 bits);
    whitened, one value per component, 0 for a component without variance; explained, each
    component's share of the variance; identity_error, how far the covariance of the
    whitened rows, measured over all of them, is from the identity.
    """
    good = vectors.where(usable(column))
    length = good.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = length["width"] if length else 1
    good = good.where(F.size(column) == width)
    only = good.select(column)

    n, sums, _ = _moments(only, width, _steps)
    # Centred on the nearest whole steps, products are small whole numbers and their sums exact.
    centre = np.round(sums / max(n, 1))
    n, rest, products = _moments(only, width, lambda array: _steps(array) - centre)
    offset = rest / max(n, 1)
    covariance = products / max(n, 1) - np.outer(offset, offset)
    values, axes = eigen_components(covariance)
    values, axes = values[:keep], axes[:, :keep]
    spread = values > 1e-12 * max(values[0], 1e-300)
    scales = np.where(spread, 1 / np.sqrt(np.where(spread, values, 1)), 0)

    fitted = vectors.sparkSession.sparkContext.broadcast((centre, offset, rest, axes * scales))

    def project(array: pa.Array) -> np.ndarray:
        centre, offset, _, transform = fitted.value
        return (_steps(array) - centre - offset) @ transform

    @F.pandas_udf("squares double, crossed double, whitened array<double>")
    def placed(entries: pd.Series) -> pd.DataFrame:
        array = pa.array(entries, pa.list_(pa.float64()))
        centred = _steps(array) - fitted.value[0]
        return pd.DataFrame({
            "squares": (centred**2).sum(axis=1), "crossed": centred @ fitted.value[2], "whitened": list(project(array))})

    measured, means, spreads = _moments(only, len(values), project)
    means = means / max(measured, 1)
    error = np.abs(spreads / max(measured, 1) - np.outer(means, means) - np.diag(spread.astype(float))).max()

    def exact(value: Column | int) -> Column:
        return (F.lit(str(value)) if isinstance(value, int) else value).cast("decimal(38,0)")

    # The sum of (n * y - rest)**2 over a vector's entries y, counted from the centre.
    rows = packed(good).withColumn("placed", placed(F.col("row").getField(column)))
    deviation = (
        exact(n * n) * exact(F.col("placed.squares"))
        - exact(2 * n) * exact(F.col("placed.crossed"))
        + exact(sum(int(r) ** 2 for r in rest))
    )
    explained = F.array(*[F.lit(float(v)) for v in values / max(np.trace(covariance), 1e-300)])
    return unpacked(
        rows, vectors.columns, n=F.lit(n).cast("long"), deviation=deviation.try_cast("long"), whitened=F.col("placed.whitened"),
        explained=explained, identity_error=F.lit(float(error)))
