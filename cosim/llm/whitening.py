"""Whitening of vectors: uncorrelated components of unit variance.

The covariance of all vectors is summed in parallel, around whole numbers next to
the mean, so vectors far from zero lose no digits and whole-number vectors give the
same sums in any order.  Its eigenvectors start in single precision and are refined
by matrix products in double and then extended precision (Ogita and Aishima), which
doubles the right digits each time.  Eigenvalues too close to be told apart by that
are solved again within the space that they span.

Only one number per pair of dimensions reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows multiplied at a time.
BLOCK = 8192


@dataclass
class Whitening:
    """``rows`` fitted vectors; ``centre + rest`` is their mean and ``sums`` their sum.

    Column ``k`` of ``components`` is the unit eigenvector of ``eigenvalues[k]``, falling.
    """

    rows: int
    sums: np.ndarray
    centre: np.ndarray
    rest: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    total: float

    def apply(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Whitened values; NaN for components without variance."""
        e = self.eigenvalues[:count]
        spread = np.sqrt(np.where(e > self.total * 1e-14, e, np.nan))
        return ((vectors - self.centre) - self.rest) @ self.components[:, :count] / spread


def complete(vector: Column) -> Column:
    """True for vectors that hold only finite numbers, at least one."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for k in range(0, batch.num_rows, BLOCK):
            values = batch.column(0).slice(k, BLOCK).flatten()
            yield values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _total(vectors: DataFrame, width: int, cells: int, part) -> np.ndarray:
    """``part(block)`` summed over all rows; each partition sends ``cells`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells)
        for block in _blocks(batches, width):
            total += part(block)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(cells, dtype=np.int32), "value": total})

    sums = vectors.mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    result = np.zeros(cells)
    for row in sums.collect():
        result[row["cell"]] = row["value"]
    return result


def _square(upper: np.ndarray, width: int) -> np.ndarray:
    full = np.zeros((width, width))
    full[np.triu_indices(width)] = upper
    return full + np.triu(full, 1).T


# Eigenvalues nearer than this, as a part of the largest entry, are told apart together.
CLOSE = 1e-6


def _groups(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Positions of values, sorted, whose neighbours lie within ``gap``."""
    order = np.argsort(-values)
    cuts = np.flatnonzero(-np.diff(values[order]) > gap) + 1
    return np.split(order, cuts)


def refined_eigenvectors(matrix: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    The largest entry of each vector is positive, so the same matrix gives the same vectors.
    """
    scale = float(np.abs(matrix).max()) or 1.0
    _, start = np.linalg.eigh((matrix / scale).astype(np.float32))
    vectors = start.astype(np.float64)
    values = np.zeros(len(matrix))
    for step in range(steps):
        exact = np.longdouble if step >= 2 else np.float64
        a, x = (matrix / scale).astype(exact), vectors.astype(exact)
        unit = np.eye(len(a), dtype=exact)
        r = unit - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = np.abs(s - np.diag(values)).sum(axis=1).max()
        gap = 2 * (off + np.abs(a).sum(axis=1).max() * np.abs(r).sum(axis=1).max())
        # Dividing by smaller distances than CLOSE would blow up rounding errors.
        groups = _groups(values, max(float(gap), CLOSE))
        together = np.zeros(a.shape, dtype=bool)
        for g in groups:
            together[np.ix_(g, g)] = True
        apart = np.where(together, 1, values[None, :] - values[:, None])
        change = np.where(together, r / 2, (s + values[None, :] * r) / apart)
        x = x + x @ change
        for g in groups:
            if len(g) > 1:
                # Shifted to the group's own middle, small differences keep their digits.
                y = x[:, g]
                inner = y.T @ (a @ y) - values[g].mean() * (y.T @ y)
                x[:, g] = y @ np.linalg.eigh(((inner + inner.T) / 2).astype(np.float64))[1].astype(exact)
        vectors = x
        if step >= 3 and np.abs(change).max() < 1e-17:
            break
    # The last step may have turned vectors of a group into each other.
    values = (vectors * (a @ vectors)).sum(axis=0) / (vectors * vectors).sum(axis=0)
    order = np.argsort(-values)
    vectors = vectors[:, order]
    vectors = vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    return (values[order] * scale).astype(np.float64), vectors.astype(np.float64)


def usable(df: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """The rows that can be whitened together, and the length of their vectors.

    Vectors that are null, empty or hold a null, NaN or infinity are left out, and so
    are those of another length than most (of equally common lengths the longer counts).
    """
    whole = df.where(complete(F.col(vector)))
    lengths = whole.groupBy(F.size(vector).alias("width")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    width = most["width"] if most else 0
    return whole.where(F.size(vector) == width), width


def fit_whitening(df: DataFrame, width: int, vector: str = "embedding") -> Whitening:
    """Fit on all rows of ``df``, whose vectors are complete and ``width`` long."""
    vectors = df.select(vector)
    sums = _total(vectors, width, width + 1, lambda v: np.append(v.sum(axis=0), len(v)))
    rows, sums = int(sums[-1]), sums[:-1]
    centre = np.rint(sums / max(rows, 1))
    upper = np.triu_indices(width)

    def products(v: np.ndarray) -> np.ndarray:
        v = v - centre
        return np.append((v.T @ v)[upper], v.sum(axis=0))

    moments = _total(vectors, width, len(upper[0]) + width, products) / max(rows, 1)
    rest = moments[len(upper[0]) :]
    covariance = _square(moments[: len(upper[0])], width) - np.outer(rest, rest)
    values, components = refined_eigenvectors(covariance) if width else (np.zeros(0), np.zeros((0, 0)))
    return Whitening(rows, sums, centre, rest, values, components, float(np.trace(covariance)))


def whiten(df: DataFrame, model: Whitening, count: int, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``(key, vector, whitened)``: the first ``count`` whitened components of every row.

    Rows must be as :func:`usable` returns them.  Components without variance are null.
    Repeated rows stay repeated; other columns are ignored.
    """
    width = len(model.components)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, BLOCK):
                part = batch.slice(k, BLOCK)
                block = next(_blocks(iter([part]), width))
                white = model.apply(block, count)
                flat = pa.array(white.ravel(), from_pandas=True)
                ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "vector": part.column(0), "key": part.column(1), "whitened": pa.ListArray.from_arrays(ends, flat),
                })

    rows = df.select(F.col(vector).alias("vector"), F.col(key).alias("key"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    done = rows.mapInArrow(apply, f"vector {kinds['vector']}, key {kinds['key']}, whitened array<double>")
    return done.select(F.col("key").alias(key), F.col("vector").alias(vector), "whitened")


def identity_error(df: DataFrame, model: Whitening, count: int, vector: str = "embedding") -> float:
    """Largest absolute entry of the whitened rows' covariance minus the identity."""
    count = min(count, len(model.components))
    if model.rows == 0 or count == 0:
        return 0.0

    def products(v: np.ndarray) -> np.ndarray:
        white = np.nan_to_num(model.apply(v, count))
        return np.append((white.T @ white).ravel(), white.sum(axis=0))

    moments = _total(df.select(vector), len(model.components), count * count + count, products) / model.rows
    mean = moments[count * count :]
    return float(np.abs(moments[: count * count].reshape(count, count) - np.outer(mean, mean) - np.eye(count)).max())
