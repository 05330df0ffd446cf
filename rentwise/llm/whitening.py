"""Whitening embeddings: projections on the leading principal components, each with variance one.

1. Vectors are put on a grid of whole numbers, and the model is fitted on every
   distinct grid vector once, so that copies carry no weight of their own.
2. Spark adds up the sums and then the products of the centred vectors; only a matrix
   of dimension by dimension reaches the driver.
3. There Householder reflections make the covariance tridiagonal, bisection on Sturm
   counts finds its leading eigenvalues, and inverse iteration their eigenvectors,
   kept at right angles within a cluster of close eigenvalues.
4. The components are handed to every task, which projects its own rows.

Nulls and odd rows: a vector that is null, empty or holds a null, NaN or infinite entry is left
out. If lengths differ, vectors of the commonest length count (of several, the longest)
and the others are left out. Repeated rows and null ids are each projected. There are no more
components than directions in which the vectors vary: none for an empty table or
for equal vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.sources.scratch import materialize
from rentwise.sources.tables import read_table

GRID = 256              # steps of the grid between 0 and 1
COMPONENTS = 4
#: Eigenvalues closer than this part of the largest one form a cluster.
CLUSTER_GAP = 1e-3
#: Directions with less than this part of the largest variance count as constant.
NO_VARIANCE = 1e-12
BLOCK_ROWS = 4096


# ---------------------------------------------------------------- eigenvectors

def tridiagonalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis ``q`` with ``matrix = q @ tridiagonal @ q.T``, by Householder reflections."""
    a, q = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, x: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are less than ``x``: the negative terms of its Sturm sequence."""
    tiny = np.finfo(float).eps * (np.abs(off).max(initial=0) + np.abs(diagonal).max(initial=0)) or np.finfo(float).tiny
    count, term = 0, 1.0
    for d, e in zip(diagonal, (0.0, *off), strict=True):
        term = d - x - e * e / term
        if abs(term) < tiny:
            term = -tiny
        count += term < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.insert(off, 0, 0))
    lowest, highest, found = float((diagonal - reach).min()), float((diagonal + reach).max()), []
    for k in range(1, count + 1):
        low, high = lowest, highest
        while low < (middle := (low + high) / 2) < high:
            if eigenvalues_below(diagonal, off, middle) > len(diagonal) - k:
                high = middle
            else:
                low = middle
        found.append(high)
    return np.array(found)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (tridiagonal - shift) x = right by elimination with row exchanges."""
    n = len(diagonal)
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    d, above, second, x = diagonal - shift, np.append(off, 0.0), np.zeros(n), right.astype(float).copy()
    for k in range(n - 1):
        below = off[k]
        if abs(below) > abs(d[k]):
            d[k], below = below, d[k]
            above[k], d[k + 1] = d[k + 1], above[k]
            second[k], above[k + 1] = above[k + 1], 0.0
            x[k], x[k + 1] = x[k + 1], x[k]
        factor = below / (d[k] or tiny)
        d[k] = d[k] or tiny
        d[k + 1] -= factor * above[k]
        above[k + 1] -= factor * second[k]
        x[k + 1] -= factor * x[k]
    for k in range(n - 1, -1, -1):
        x[k] -= above[k] * x[k + 1] if k + 1 < n else 0.0
        x[k] -= second[k] * x[k + 2] if k + 2 < n else 0.0
        x[k] /= d[k] if abs(d[k]) > tiny else np.copysign(tiny, d[k])
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows."""
    diagonal, off, basis = tridiagonalize(matrix)
    values = leading_eigenvalues(diagonal, off, min(count, len(matrix)))
    vectors, start = [], np.random.default_rng(1)
    for k, value in enumerate(values):
        close = [v for v, other in zip(vectors, values[:k], strict=True) if other - value <= CLUSTER_GAP * abs(values[0])]
        x = start.standard_normal(len(matrix))
        for _ in range(6):
            x = solve_shifted(diagonal, off, value, x / np.linalg.norm(x))
            for _ in range(2):
                for v in close:
                    x -= (v @ x) * v
                x /= np.linalg.norm(x)
        vectors.append(x)
    return values, np.array(vectors).reshape(len(values), len(matrix)) @ basis.T


# ---------------------------------------------------------------- fitting and projecting

def grid_vector(embedding: Column) -> Column:
    """The vector on the grid, or null if it is empty or an entry is null or not finite."""
    entries = F.transform(embedding, lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite & (F.size(entries) > 0), F.transform(entries, lambda c: F.floor(GRID * c).cast("long")))


def _blocks(batches):
    """The vectors of each batch as matrices of one length."""
    for batch in batches:
        lists = batch.column("x")
        lengths = np.diff(lists.offsets.to_numpy())
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            for k in range(0, len(own), BLOCK_ROWS):
                rows = pa.array(own[k:k + BLOCK_ROWS])
                yield batch.take(rows), lists.take(rows).flatten().to_numpy().reshape(-1, length)


def _added_up(vectors: DataFrame, products) -> np.ndarray:
    """The sum of ``products(block)``, arrays of one shape, over all blocks of vectors."""
    def partial(batches):
        total = None
        for _, x in _blocks(batches):
            part = products(x)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel().astype(float))], ["at", "value"])

    sums = vectors.select("x").mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toPandas()["value"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """What is known of the fitted vectors, and their leading components."""

    n: int                      # distinct vectors
    sums: tuple[int, ...]       # of each dimension
    values: np.ndarray          # variances along the components, falling
    components: np.ndarray      # unit vectors, one a row
    explained: np.ndarray       # parts of the whole variance
    identity_error: float       # largest difference between the projections' covariance and the identity

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact squared distances from the mean, times ``n`` squared."""
        largest = self.n * max(int(np.abs(x).max(initial=0)), 1) + max(map(abs, self.sums), default=0)
        exact = np.int64 if largest ** 2 * max(1, x.shape[1]) < 1 << 63 else object
        return ((self.n * x.astype(exact) - np.array(self.sums, exact)) ** 2).sum(axis=1).tolist()

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array(self.sums, float) / self.n) @ (self.components / np.sqrt(self.values)[:, None]).T

    def transform(self, vectors: DataFrame) -> DataFrame:
        """``vec_id``, exact ``deviation`` and ``whitened`` coordinates of grid vectors ``x``; a deviation of more than 64 bits is null."""
        def projected(batches):
            for batch, x in _blocks(batches):
                if x.shape[1] == len(self.sums):
                    exact = [d if d < 1 << 63 else None for d in self.deviations(x)]
                    yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(exact, pa.int64()), pa.array(list(self.project(x)), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

        kind = vectors.schema["vec_id"].dataType.simpleString()
        return vectors.select("vec_id", "x").mapInArrow(projected, f"vec_id {kind}, deviation long, whitened array<double>")


def fit_whitening(vectors: DataFrame, count: int = COMPONENTS) -> Whitening:
    """Fit on the distinct grid vectors of column ``x``."""
    distinct = materialize(vectors.select("x").distinct(), "distinct-vectors")
    sums = distinct.select(F.size("x").alias("length"), F.posexplode("x").alias("at", "value")).groupBy("length", "at").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    lengths = sums.where("at = 0").orderBy(F.desc("n"), F.desc("length")).limit(1).collect()
    if not lengths:
        return Whitening(0, (), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    length, n = lengths[0]["length"], lengths[0]["n"]
    totals = tuple(r["total"] for r in sums.where(F.col("length") == length).orderBy("at").collect())
    distinct = distinct.where(F.size("x") == length)
    mean = np.array(totals, float) / n

    covariance = _added_up(distinct, lambda x: (x - mean).T @ (x - mean)).reshape(length, length) / n
    covariance = (covariance + covariance.T) / 2
    values, components = leading_components(covariance, count if covariance.any() else 0)
    varied = values > NO_VARIANCE * values.max(initial=0.0)
    values, components = values[varied], components[varied]
    fitted = Whitening(n, totals, values, components, values / np.trace(covariance) if len(values) else values, 0.0)
    if not len(values):
        return fitted

    def moments(x):
        # A leading one gives the sums beside the products.
        y = np.column_stack((np.ones(len(x)), fitted.project(x)))
        return y.T @ y

    moment = _added_up(distinct, moments).reshape(len(values) + 1, -1) / n
    error = np.abs(moment[1:, 1:] - np.outer(moment[0, 1:], moment[0, 1:]) - np.eye(len(values))).max()
    return Whitening(n, totals, values, components, fitted.explained, float(error))


def whiten(embeddings: DataFrame, count: int = COMPONENTS, *, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[Whitening, DataFrame]:
    """The fitted model, and ``vec_id``, ``deviation`` and ``whitened`` for each usable row of ``embeddings``."""
    vectors = embeddings.select(F.col(id_col).alias("vec_id"), grid_vector(F.col(vector_col)).alias("x")).where("x is not null")
    model = fit_whitening(vectors, count)
    return model, model.transform(vectors)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vector of the ``embeddings`` table and component: its whitened coordinate, beside figures of the fit."""
    model, rows = whiten(read_table(spark, data_dir, "embeddings"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.try_element_at(explained, F.col("at") + 1).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
