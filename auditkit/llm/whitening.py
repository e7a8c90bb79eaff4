"""Whitening of embeddings: projections on their principal components, each scaled to variance 1.

The covariance is summed up over all rows by Spark, from whole numbers that are
centred before they are multiplied, so that nothing cancels out. Its
eigenvectors are found in single precision and then corrected in double
precision by Ogita and Aishima's refinement, which needs only products of
matrices and about doubles the right digits with each step. Eigenvectors whose
eigenvalues lie too close to be told apart that way are found by the same
means within the small matrix that they span.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.llm.vectors import commonest_length, matrix_of

STEPS = 8
ROUNDING = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` found: the number of vectors and their ``sums``, and of each component its direction and variance.

    ``explained`` is each component's share of the whole variance. ``identity_error``
    is the largest difference between the covariance of the whitened rows and the identity.
    """
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def project(self, vectors: np.ndarray) -> np.ndarray:
        near = self.sums // self.n  # whole numbers, so that the first difference is exact
        return ((vectors - near) - (self.sums - near * self.n) / self.n) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, vectors: np.ndarray) -> pa.Array:
        """Sum of the squares of ``n * vector - sums``; null beyond 64 bits."""
        near = self.sums // self.n
        apart = (vectors - near) * self.n - (self.sums - near * self.n)
        size = (((vectors - near) * float(self.n)) ** 2).sum(1)
        return pa.array((apart ** 2).sum(1), pa.int64(), mask=size > 2.0 ** 62)


def _totals(rows: DataFrame, vector: str, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The values that ``measure`` gives for a matrix of rows, summed up over all rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(matrix_of(b.column(0))) for b in batches if b.num_rows), start=0)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["totals"])
    parts = rows.select(vector).mapInArrow(add, f"totals array<{kind}>")
    exact = "decimal(38,0)" if kind == "long" else kind
    found = parts.select(F.posexplode("totals").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast(exact)).alias("value"))
    return [r["value"] for r in found.orderBy("at").collect()]


def _correct(a: np.ndarray, x: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One refinement of approximate eigenvectors.

    Returns the eigenvalues, better vectors, how far apart eigenvalues must be
    to be told apart, and how far the given vectors were from orthogonal units.
    """
    r = np.eye(len(a)) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    doubt = max(least, 16 * (np.linalg.norm(s - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(r)))
    gaps = values[None, :] - values[:, None]
    close = np.abs(gaps) <= doubt
    return values, x + x @ np.where(close, r / 2, (s + values * r) / np.where(close, 1, gaps)), doubt, np.linalg.norm(r)


def eigenvectors(a: np.ndarray, least: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors of a symmetric matrix, to double precision.

    Eigenvalues no further apart than ``least``, by default a multiple of the
    rounding error, count as equal: any orthogonal directions serve for them.
    """
    size = np.linalg.norm(a)
    least = 16 * len(a) * ROUNDING * size if least is None else least
    if size <= least:
        return np.diag(a).copy(), np.eye(len(a))
    x = np.linalg.eigh((a / size).astype(np.float32))[1].astype(float)[:, ::-1]
    for _ in range(STEPS):
        values, x, doubt, skew = _correct(a, x, least)
        order = np.argsort(-values, kind="stable")
        values, x = values[order], x[:, order]
        if doubt <= least and skew <= 64 * len(a) * ROUNDING:
            break
        # Runs of eigenvalues too close to each other are solved within the space of their vectors.
        edges = np.flatnonzero(np.diff(values, prepend=np.inf, append=-np.inf) < -doubt)
        for start, stop in zip(edges[:-1], edges[1:]):
            of = x[:, start:stop]
            inner = of.T @ (a @ of - values[start:stop].mean() * of)
            if stop - start > 1 and least < np.linalg.norm(inner) < size / 2:
                x[:, start:stop] = of @ eigenvectors((inner + inner.T) / 2, least)[1]
    for _ in range(4):  # what rounding has left between directions of nearly equal eigenvalues
        x = x + x @ (np.eye(len(a)) - x.T @ x) / 2
    return values, x


def fit(rows: DataFrame, components: int, vector: str = "vector") -> Whitening:
    """Find up to ``components`` principal components of a column of whole-number vectors.

    Null vectors, and those of another length than most, don't count. Directions
    in which the vectors don't vary are no components; a table without vectors,
    or with only equal ones, has none. Repeated rows count each time.
    """
    length = commonest_length(rows, vector)
    rows = rows.where(F.size(vector) == length)
    none = Whitening(0, np.zeros(length, np.int64), np.zeros((length, 0)), np.zeros(0), np.zeros(0))
    if not length:
        return none
    n, *sums = map(int, _totals(rows, vector, lambda x: np.append(len(x), x.sum(0)), "long"))
    sums = np.array(sums)
    near = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - near).astype(float)
        return np.concatenate([y.sum(0), (y.T @ y).ravel()])
    found = np.array(_totals(rows, vector, products, "double"), np.longdouble)
    rest, squares = found[:length], found[length:].reshape(length, length)
    covariance = ((squares - np.outer(rest, rest) / n) / n).astype(float)
    values, x = eigenvectors((covariance + covariance.T) / 2)
    whole = np.trace(covariance)
    kept = np.flatnonzero(values[:components] > length * ROUNDING * whole)
    x = x[:, kept] * np.where(np.take_along_axis(x, np.abs(x).argmax(0)[None], 0)[0] < 0, -1, 1)[kept]
    model = replace(none, n=n, sums=sums, directions=x, variances=values[kept], explained=values[kept] / whole)
    if not len(kept):
        return model

    def check(x: np.ndarray) -> np.ndarray:
        y = model.project(x)
        return np.concatenate([y.sum(0), (y.T @ y).ravel()])
    found = np.array(_totals(rows, vector, check, "double")) / n
    mean, squares = found[:len(kept)], found[len(kept):].reshape(len(kept), -1)
    return replace(model, identity_error=float(np.abs(squares - np.outer(mean, mean) - np.eye(len(kept))).max()))


def whiten(rows: DataFrame, model: Whitening, vector: str = "vector", output: str = "whitened") -> DataFrame:
    """Add a struct of the whitened ``values`` and the vector's ``deviation`` from the mean.

    ``deviation`` is the sum of the squares of ``n * vector - sums``, exact, or null
    beyond 64 bits. The struct is null for null vectors and those of another
    length than the model's. An existing column of this name is replaced.
    """
    length = len(model.sums)

    @F.arrow_udf("deviation long, values array<double>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            fits = pa.array([n == length for n in column.value_lengths().to_pylist()], pa.bool_())
            at = np.full(len(column), -1)
            at[fits.to_numpy(zero_copy_only=False)] = np.arange(fits.true_count)
            x = matrix_of(column.filter(fits)) if fits.true_count else np.zeros((0, length), np.int64)
            found = pa.StructArray.from_arrays([model.deviations(x), pa.array(list(model.project(x)), pa.list_(pa.float64()))], ["deviation", "values"])
            yield found.take(pa.array(at, mask=at < 0))
    if not model.n:
        return rows.withColumn(output, F.lit(None).cast("struct<deviation: bigint, values: array<double>>"))
    return rows.withColumn(output, apply(F.col(vector)))
