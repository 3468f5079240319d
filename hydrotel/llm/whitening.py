"""Whitens embeddings: coordinates without correlation, each with variance 1.

The principal components are found incrementally.  Each task keeps the eigenvalues and
eigenvectors of the scatter of the vectors it has seen.  One more vector changes the
scatter by a matrix of rank one; the new eigenvalues are the roots of a secular equation
between the old ones, and directions that the vector does not touch, or that share an
eigenvalue, are left out of it (deflation).  The spectra of two tasks are combined in the
same way, one eigenvector after the other.  In the end all tasks project their vectors on
the basis found, and the covariance of these projections, which is almost diagonal, gives
the components to double precision (Rayleigh-Ritz).

Entries are rounded down to steps of 1/64 first, so that copies which differ in their last
bits are one vector, and sums are exact.  Every different vector counts once.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hydrotel.session import new_run_dir

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: Vectors whose spectrum one task finds, and spectra that one task combines.
VECTORS_TOGETHER = 4096
SPECTRA_TOGETHER = 16
EPS = np.finfo(float).eps
#: Relative error of the secular equation at which a root is taken; the last step removes what is left of it.
PRECISION = 1e-11


_WHITENED = pa.struct([("whitened", pa.list_(pa.float64())), ("deviation", pa.int64())])
T = TypeVar("T")


@dataclass
class Spectrum:
    """Number and sum of vectors, and the eigenvalues and eigenvectors (columns) of their scatter."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def add_vector(self, x: np.ndarray) -> None:
        if self.n:
            self.add_direction((x - self.total / self.n) * np.sqrt(self.n / (self.n + 1)))
        self.n, self.total = self.n + 1, self.total + x

    def add_spectrum(self, other: Spectrum) -> None:
        """Adds all vectors of another spectrum."""
        if self.n and other.n:
            apart = self.total / self.n - other.total / other.n
            self.add_direction(apart * np.sqrt(self.n / (self.n + other.n) * other.n))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.add_direction(vector * np.sqrt(value))
        self.n, self.total = self.n + other.n, self.total + other.total

    def with_all(self, other: Spectrum) -> Spectrum:
        self.add_spectrum(other)
        return self

    def add_direction(self, w: np.ndarray) -> None:
        """Adds the matrix w w' to the scatter."""
        order = np.argsort(self.values)
        d, u = self.values[order], self.vectors[:, order]
        z = w @ u
        scale = max(d[-1], z @ z)
        # Equal eigenvalues: a reflection turns their eigenvectors until only one meets w.
        starts = np.flatnonzero(np.diff(d, prepend=-np.inf) > 8 * EPS * scale)
        for a, b in zip(starts, np.append(starts[1:], len(d))):
            if b - a > 1:
                v = z[a:b].copy()
                length = np.linalg.norm(v)
                v[-1] += np.copysign(length, v[-1])
                if length > 0:
                    u[:, a:b] -= np.outer(u[:, a:b] @ v, v * (2 / (v @ v)))
                    z[a:b] = 0
                    z[b - 1] = -np.copysign(length, v[-1])
        active = np.flatnonzero(np.abs(z) > 8 * EPS * np.sqrt(scale))
        if len(active):
            d[active], turn = rank_one_spectrum(d[active], z[active])
            u[:, active] = u[:, active] @ turn
        self.values, self.vectors = d, u


def rank_one_spectrum(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(d) + z z', for growing d and no zero in z.

    The i-th eigenvalue is the root of 1 + sum(z^2 / (d - x)) between d[i] and d[i+1].
    It is searched as its distance from the nearer of the two, in which nothing cancels.
    """
    k, squares = len(d), z * z
    above = np.append(d[1:], d[-1] + squares.sum())
    rows = np.arange(k)
    gaps = np.append(np.diff(d), squares.sum())
    at_middle = 1 + (squares / (d - d[:, None] - gaps[:, None] / 2)).sum(1)
    from_above = (at_middle < 0) & (rows < k - 1)
    origin = np.where(from_above, above, d)
    poles = d - origin[:, None]
    low = np.where(from_above, -gaps / 2, np.where(at_middle < 0, gaps / 2, 0))
    high = np.where(from_above, 0, np.where(at_middle < 0, gaps, gaps / 2))
    lower = d - origin
    upper = lower + gaps
    x = (low + high) / 2
    below = (rows <= rows[:, None]).astype(float)
    for _ in range(60):
        inverse = 1 / (poles - x[:, None])
        slopes = squares * inverse
        falling = np.einsum("ij,ij->i", slopes, below)
        everything = slopes.sum(1)
        f = 1 + everything
        settled = np.abs(f) <= PRECISION * (1 + everything - 2 * falling)
        if settled.all():
            break
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        slopes *= inverse
        left = np.einsum("ij,ij->i", slopes, below)
        right = slopes.sum(1) - left
        # The root of a function with the two neighbouring poles that touches f here.
        p, q = lower - x, upper - x
        a = (p + q) * f - p * q * (left + right)
        b = p * q * f
        c = f - p * left - q * right
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = x + step
        x = np.where(settled, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    # The weights for which these roots are exact keep the eigenvectors orthogonal.
    apart = poles - x[:, None]
    partner = np.where(rows[:-1, None] < rows, d[:-1, None], d[1:, None]) - d
    weights = np.copysign(np.sqrt(np.prod(-apart[:-1] / partner, axis=0) * -apart[-1]), z)
    vectors = (weights / apart).T
    return origin + x, vectors / np.linalg.norm(vectors, axis=0)


@dataclass
class Whitening:
    """What whitening needs: n different vectors, their sum, and the components with their variances."""

    n: int
    total: np.ndarray
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    trace: float = 0.0
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.n - self.total) / max(self.n, 1)

    def coordinates(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def whole_steps(vectors: DataFrame) -> DataFrame:
    """All columns and `x`, the entries of `embedding` in whole steps, for rows without null or non-finite entries."""
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    steps = F.transform("embedding", lambda c: (F.floor(c.cast("double") * STEPS) + OFFSET).cast("bigint"))
    return vectors.drop("x").where(F.col("embedding").isNotNull() & F.forall("embedding", entry)).withColumn("x", steps)


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    """Lists as rows; entries that a shorter list lacks are those of 0."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.full((len(column), size), OFFSET, np.int64)
    out[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _over_tasks(rows: DataFrame, parts: int, work: Callable[[Iterator[pa.Array]], T], add: Callable[[T, T], T]) -> T:
    """Applies `work` to the vectors of each task, and combines the results, a few in each task, until one is left."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(batch.column("x") for batch in batches)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId() % parts], "found": [pickle.dumps(found)]})

    def together(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        found = reduce(add, (pickle.loads(row.as_py()) for row in table["found"]))
        return pa.table({"part": [key[0].as_py()], "found": [pickle.dumps(found)]})

    found = rows.select("x").mapInArrow(task, "part bigint, found binary")
    while True:
        found = found.groupBy(F.floor(F.col("part") / SPECTRA_TOGETHER)).applyInArrow(together, "part bigint, found binary")
        parts = -(-parts // SPECTRA_TOGETHER)
        if parts == 1:
            return pickle.loads(found.first()["found"])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The first principal components of all different vectors `x`, as `whole_steps` gives them.

    Components without variance are left out, so there may be fewer.  A vector that is
    shorter than the longest one counts as if it went on with zeros.  The driver gets
    sums and matrices over dimensions, whatever the number of vectors.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "whitening")
    vectors.select("x").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    n, size = fit.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not n or not size:
        return Whitening(n, np.zeros(size, np.int64))
    parts = -(-n // VECTORS_TOGETHER)

    def spectrum(columns: Iterator[pa.Array]) -> Spectrum:
        found = Spectrum.empty(size)
        for column in columns:
            for x in as_matrix(column, size):
                found.add_vector(x)
        return found

    def squares(coordinates: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        """The covariance of the vectors in other coordinates."""
        def work(columns: Iterator[pa.Array]) -> np.ndarray:
            total = np.zeros((width, width))
            for column in columns:
                y = coordinates(as_matrix(column, size))
                total += y.T @ y
            return total
        return _over_tasks(fit, parts, work, np.add) / n

    found = _over_tasks(fit.repartition(parts, "x"), parts, spectrum, Spectrum.with_all)
    result = Whitening(n, found.total)
    covariance = squares(lambda x: result.centred(x) @ found.vectors, size)
    values, turn = np.linalg.eigh(covariance)
    best = [i for i in np.argsort(values)[::-1][:components] if values[i] > size * 1e-12 * values[-1]]
    result.trace, result.variances = float(np.trace(covariance)), values[best]
    directions = found.vectors @ turn[:, best]
    # Of the two directions of a component, that in which its largest entry is positive.
    signs = np.sign(directions[np.abs(directions).argmax(0), range(len(best))]) if best else 1
    result.directions = directions * signs
    if best:
        result.identity_error = float(np.abs(squares(result.coordinates, len(best)) - np.eye(len(best))).max())
    return result


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """All rows of `vectors`, whose `x` are vectors in whole steps, with `whitened` and `deviation`.

    `whitened` has a coordinate for each component.  `deviation` is the exact sum of
    (n x - S)^2 over dimensions, for the n vectors of the model and their sum S, or null
    if it does not fit a long.
    """
    @F.arrow_udf(from_arrow_type(_WHITENED))
    def apply(column: pa.Array) -> pa.Array:
        x = as_matrix(column, len(model.total))
        if not len(model.variances):
            return pa.array([{"whitened": [], "deviation": 0}] * len(x), _WHITENED)
        apart = x * model.n - model.total
        fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63
        coordinates = pa.FixedSizeListArray.from_arrays(model.coordinates(x).ravel(), len(model.variances))
        deviation = pa.array((apart * apart).sum(1), mask=~fits)
        return pa.StructArray.from_arrays([coordinates.cast(_WHITENED[0].type), deviation], fields=list(_WHITENED))

    return (vectors.drop("whitened", "deviation").withColumn("found", apply("x"))
            .select(*[vectors[c] for c in vectors.columns if c not in ("whitened", "deviation")], "found.*"))
