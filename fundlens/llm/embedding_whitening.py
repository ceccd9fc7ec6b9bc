r"""Whitening of vectors with exactly computed covariances.

Every entry is first put on a grid of whole numbers, x = floor(64 c) + 1,000,000.
The covariance of two dimensions follows from variances alone:

    2 cov(i, j) = var(x_i + x_j) - var(x_i) - var(x_j)

So the tasks only add up squares of centred whole numbers, one sum for each
dimension and one for each sum of two dimensions.  All of these are exact, and so
does not depend on how the rows are spread over tasks.  The driver gets one number
per pair of dimensions, whatever the number of vectors.

Values are centred on the whole number next to the mean; what is left of the mean,
a fraction known exactly, is taken off the finished sums.

Defined cases: vectors that are null or empty, or hold a null or non-finite entry
or one of 2^40 or more in size, are dropped.  If vectors differ in length, only
those of the most frequent length stay (of equally frequent ones, the longest).
Directions in which the vectors do not vary cannot be scaled to unit variance and
are left out, so a table of equal vectors, or one without usable vectors, gives no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS, SHIFT = 64, 1_000_000
_ROWS = 1024


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows that can be whitened."""
    value = F.col("embedding").cast("array<double>")
    sound = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0**40))
    rows = vectors.select("vec_id", value.alias("embedding")).filter(F.coalesce(sound, F.lit(False)))
    lengths = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.filter(F.size("embedding") == (lengths.length if lengths else 0))


def _grids(batches: Iterator[pa.RecordBatch], centre: np.ndarray | int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-number vectors less ``centre``, up to 1,024 rows at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            part = batch.slice(at, _ROWS)
            entries = np.asarray(part.column("embedding").flatten(), dtype=np.float64).reshape(part.num_rows, -1)
            yield part.column("vec_id"), np.floor(STEPS * entries).astype(np.int64) + SHIFT - centre


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """The same whole numbers, as Python's if ``terms`` squares of them could pass 64 bits."""
    return values if int(np.abs(values).max(initial=0)) ** 2 * terms < 2**63 else values.astype(object)


def _add_up(rows: DataFrame, sums) -> list[int]:
    """Exact totals of the whole numbers that ``sums`` makes of each part of the vectors, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, grid in _grids(batches, 0):
            part = np.array([int(v) for v in sums(grid)], dtype=object)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([Decimal(v) for v in total], pa.decimal128(38, 0))], ["place", "total"])

    found = rows.mapInArrow(run, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total")).collect()
    return [int(r.total) for r in sorted(found)]


def pair_squares(grid: np.ndarray) -> Iterator[int]:
    """Sums of squares of each dimension, then of each sum of two dimensions (i < j)."""
    grid = _exact(grid, 4 * len(grid))
    yield from (grid * grid).sum(axis=0)
    for i in range(grid.shape[1] - 1):
        both = grid[:, i:i + 1] + grid[:, i + 1:]
        yield from (both * both).sum(axis=0)


@dataclass
class Whitening:
    """What a task needs to whiten a vector."""

    n: int
    centre: np.ndarray  # whole number next to the mean of each dimension
    left: list[int]  # n times what the mean exceeds it by
    variances: np.ndarray  # of the components, falling
    directions: np.ndarray  # one column for each component
    total: float  # the trace of the covariance

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Whitened values of centred whole-number vectors."""
        return (grid - np.array([v / self.n for v in self.left])) @ self.directions / np.sqrt(self.variances)

    def deviations(self, grid: np.ndarray) -> list[int]:
        """The exact sum over dimensions of (n x - S)^2 for each vector."""
        grid, left = _exact(grid, grid.shape[1]), np.array(self.left, dtype=object)
        squares, shared = (grid * grid).sum(axis=1), grid.astype(object) @ left
        rest = sum(v * v for v in self.left)
        return [self.n * (self.n * int(a) - 2 * int(b)) + rest for a, b in zip(squares, shared, strict=True)]


def covariance(n: int, left: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from the sums of ``pair_squares`` over centred vectors."""
    size = len(left)
    variance = lambda total, rest: Fraction(n * total - rest * rest, n * n)
    single = [variance(squares[i], left[i]) for i in range(size)]
    out, at = np.diag([float(v) for v in single]), size
    for i in range(size - 1):
        for j in range(i + 1, size):
            out[i, j] = out[j, i] = float((variance(squares[at], left[i] + left[j]) - single[i] - single[j]) / 2)
            at += 1
    return out


def fit_whitening(rows: DataFrame, components: int = 32) -> Whitening | None:
    """Learns the components from all rows of ``usable_vectors``; None if they do not vary."""
    found = _add_up(rows, lambda grid: [len(grid), *grid.sum(axis=0)])
    if not found:
        return None
    n, sums = found[0], found[1:]
    centre = np.array([round(Fraction(s, n)) for s in sums], dtype=np.int64)
    left = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    matrix = covariance(n, left, _add_up(rows, lambda grid: pair_squares(grid - centre)))
    values, directions = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > len(sums) * np.finfo(float).eps * max(values[-1], 0)][:components]
    return Whitening(n, centre, left, values[order], directions[:, order], float(np.trace(matrix))) if len(order) else None


def identity_error(rows: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    size = len(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for _, grid in _grids(batches, fit.centre):
            white = fit.project(grid)
            total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

    sums = rows.mapInArrow(run, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    means = np.array([r.total for r in sorted(sums)]).reshape(size + 1, size) / fit.n
    return float(np.abs(means[:-1] - np.outer(means[-1], means[-1]) - np.eye(size)).max())


def whiten_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row for each usable vector and component, strongest component first.

    Needs ``vec_id`` and ``embedding``.  Returns vec_id, component (from 1), n (the number
    of vectors), deviation (exact, see ``Whitening.deviations``), whitened, explained (the
    component's part of all variance) and identity_error (the same value in every row).
    """
    rows = usable_vectors(vectors)
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    fit = fit_whitening(rows, components)
    if fit is None:
        return rows.sparkSession.createDataFrame([], schema)
    error, size = identity_error(rows, fit), len(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grid in _grids(batches, fit.centre):
            rows = np.repeat(np.arange(len(grid)), size)
            fixed = lambda value: pa.array(np.full(len(rows), value))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(rows)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(grid))), fixed(fit.n),
                 pa.array([Decimal(v) for v in fit.deviations(grid)], pa.decimal128(38, 0)).take(pa.array(rows)),
                 pa.array(fit.project(grid).ravel()), pa.array(np.tile(fit.variances / fit.total, len(grid))), fixed(error)],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)
