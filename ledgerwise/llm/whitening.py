"""Whiten embeddings with a spectral decomposition built from polar decompositions.

The covariance of the vectors is split into its components by divide and conquer:
the polar factor of the covariance, shifted by a value inside its spectrum, gives the
projectors on the components above and below that value; each part is then a smaller
symmetric problem of its own.  The polar factor comes from QDWH, a dynamically weighted
Halley iteration of QR and Cholesky-like steps that converges in about six rounds for
any matrix.  Only matrices of the vectors' width reach the driver; all rows are
summed and projected in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.llm.common import stored

_EPS = np.finfo(float).eps
#: Entries of this size and more do not fit the grid of whole numbers.
TOO_LARGE = 2.0**46


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: its eigenvalues become 1 and -1."""
    size = len(matrix)
    x, least = matrix / np.linalg.norm(matrix), _EPS
    for _ in range(40):
        square = min(least**2, 1.0)
        bend = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + bend)
        a = root + np.sqrt(8 - 4 * bend + 8 * (2 - square) / (square * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
            step = q[:size] @ q[size:].T / np.sqrt(c)
        else:
            step = np.linalg.solve(np.eye(size) + c * x.T @ x, x.T).T
        new = b / c * x + (a - b / c) * step
        new = (new + new.T) / 2
        change, x = np.linalg.norm(new - x), new
        least = min(least * (a + b * square) / (1 + c * square), 1.0)
        if change < size * _EPS or (change < 1e-6 and least > 1 - 1e-6):
            break
    return x


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the components above and below a shift, or none if all are equal."""
    size, diagonal = len(matrix), np.diag(matrix)
    middle = np.trace(matrix) / size  # always between the extreme eigenvalues
    spread = np.linalg.norm(matrix - middle * np.eye(size))
    for shift in (np.median(diagonal), middle, middle + 1e-3 * spread, middle - 1e-3 * spread):
        above = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
        count = round(np.trace(above))
        if 0 < count < size and np.linalg.norm(above @ above - above) < 1e-9:
            # Twice is enough: the first pass finds the spaces, the second one cleans them.
            basis = np.random.default_rng(size).standard_normal((size, size))
            for _ in range(2):
                basis, _ = np.linalg.qr(np.hstack([above @ basis[:, :count], basis[:, count:] - above @ basis[:, count:]]))
            return basis[:, :count], basis[:, count:]
    return None


def components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and its unit eigenvectors as columns."""
    scale, done = np.linalg.norm(matrix), []
    open_parts = [np.eye(len(matrix))]
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ matrix @ basis
        part = (part + part.T) / 2
        off_diagonal = np.linalg.norm(part - np.diag(np.diag(part)))
        halves = None if off_diagonal <= len(part) * _EPS * scale else _halves(part)
        if halves is None:
            done.append(basis)
        else:
            open_parts += [basis @ half for half in halves]
    vectors = np.hstack(done)
    values = np.einsum("ij,ik,kj->j", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Centre:
    """The exact mean of ``count`` whole-number vectors, as total over count."""

    count: int
    totals: tuple[int, ...]

    @property
    def nearest(self) -> np.ndarray:
        return np.array([(2 * t + self.count) // (2 * self.count) for t in self.totals], np.int64)

    @property
    def left_over(self) -> list[int]:
        """Totals of the vectors less the nearest whole number."""
        return [t - self.count * int(m) for t, m in zip(self.totals, self.nearest, strict=True)]

    def off(self, points: np.ndarray) -> np.ndarray:
        """Points less the mean; whole numbers are taken off first, so no digits are lost."""
        return (points - self.nearest) - np.array([t / self.count for t in self.left_over])

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Exact sums over dimensions of (count * point - totals) squared."""
        near, left = points - self.nearest, self.left_over
        largest = self.count * int(np.abs(near).max(initial=0)) + max(map(abs, left), default=0)
        if largest**2 * len(left) < 2**63:
            found = ((self.count * near - np.array(left, np.int64)) ** 2).sum(axis=1)
            return pa.array(found).cast(pa.decimal128(38, 0))
        exact = ((self.count * near.astype(object) - np.array(left, object)) ** 2).sum(axis=1)
        return pa.array([int(v) if v < 10**38 else None for v in exact], pa.decimal128(38, 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(view: Callable[[np.ndarray], np.ndarray]) -> Callable:
    """Sums over rows of the outer product of ``view`` of a vector: one output row for each matrix row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                seen = view(_matrix(batch.column("point")))
                total = seen.T @ seen + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "products": pa.array(list(total))})

    return run


def covariance(points: DataFrame, count: int, view: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of ``view`` of all points; ``view`` must return centred values."""
    parts = points.select("point").mapInArrow(_products(view), "line int, products array<double>")
    sums = parts.select("line", F.posexplode("products").alias("at", "product")).groupBy("line", "at").agg(F.sum("product").alias("total"))
    found = sums.toPandas()
    matrix = np.zeros([int(found["line"].max()) + 1] * 2)
    matrix[found["line"], found["at"]] = found["total"] / count
    return (matrix + matrix.T) / 2


def grid_points(vector: Column) -> Column:
    """Entries as whole numbers: 64ths of one, moved up by a million."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * 64) + F.lit(1_000_000).cast("long"))


def usable(vector: Column) -> Column:
    """Whether a vector has entries, none of them null, infinite, not a number or ``TOO_LARGE``."""
    fine = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & fine, F.lit(False))


def whiten(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Project every vector on the ``most`` strongest components, each scaled to a variance of one.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not used.  Every distinct
    vector counts once towards mean and covariance, however often it is repeated, and every
    row gets a result row.  Returns ``vec_id``, ``n`` (distinct vectors), ``deviation``
    (exact squared distance from the mean, times n squared; null beyond 38 digits), the arrays
    ``whitened`` and ``explained`` (share of all variance) with one entry for each component,
    and ``identity_error``, the largest entry by which the covariance of the whitened vectors
    strays from the identity.

    Rows whose vector is null, empty, or holds null, non-finite or huge entries are left out,
    as are vectors of another length than most (the longest at a tie).  Components without
    variance cannot be scaled and are left out, so equal vectors have none at all.
    """
    found = stored(vectors.where(usable(F.col("embedding"))).select("vec_id", grid_points(F.col("embedding")).alias("point")), "grid-points")
    schema = T.StructType([
        found.schema["vec_id"], T.StructField("n", T.LongType()), T.StructField("deviation", T.DecimalType(38, 0)),
        T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("explained", T.ArrayType(T.DoubleType())),
        T.StructField("identity_error", T.DoubleType())])
    width = found.groupBy(F.size("point").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], schema)
    points = found.where(F.size("point") == width["width"])
    once = stored(points.select("point").distinct(), "distinct-points")

    totals = once.select(F.posexplode("point").alias("at", "entry")).groupBy("at").agg(
        F.sum(F.col("entry").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")).orderBy("at").collect()
    centre = Centre(totals[0]["n"], tuple(int(r["total"]) for r in totals))
    spread = covariance(once, centre.count, centre.off)
    values, axes = components(spread)
    kept = int((values > len(values) * _EPS * max(values[0], 0)).sum())
    kept = min(kept, most)
    scaled = axes[:, :kept] / np.sqrt(values[:kept])
    explained, error = (values[:kept] / np.trace(spread)).tolist() if kept else [], 0.0
    if kept:
        error = float(np.abs(covariance(once, centre.count, lambda p: centre.off(p) @ scaled) - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if rows:
                seen = _matrix(batch.column("point"))
                ends = pa.array(np.arange(rows + 1, dtype=np.int32) * kept)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id"), pa.array(np.full(rows, centre.count)), centre.deviations(seen),
                    pa.ListArray.from_arrays(ends, pa.array((centre.off(seen) @ scaled).ravel())),
                    pa.ListArray.from_arrays(ends, pa.array(np.tile(np.array(explained, float), rows))),
                    pa.array(np.full(rows, error))], names=schema.names)

    return points.mapInArrow(run, schema)
