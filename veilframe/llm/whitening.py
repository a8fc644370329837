"""Principal components and whitening of embedding tables.

The covariance is gathered from centred vectors, one small matrix a task.  Its components
come from a pivoted Cholesky factor: one-sided Jacobi rotations make the factor's columns
orthogonal, whose squared norms are then the eigenvalues.  What reaches the session's own
process depends on the number of dimensions only, not on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.llm.storage import with_columns

#: Components are numbered from 1 and kept up to this number.
COMPONENTS = 8
#: Entries are counted in units of 1 / SCALE above -SHIFT, so that sums of them are exact.
SCALE, SHIFT = 1024, 100_000
#: Larger entries would not fit such a count and are treated as infinite.
LARGEST_ENTRY = 2.0 ** 40
RESULTS = ("component", "n", "deviation", "whitened", "explained", "identity_error")


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to a positive semidefinite matrix, one column for each rank.

    The largest diagonal entry left is the next pivot, so a matrix of low rank ends early.
    """
    rest, columns = matrix.astype(float), []
    floor = np.finfo(float).eps * len(matrix) * max(np.trace(matrix), 0.0)
    while len(columns) < len(matrix) and rest.diagonal().max() > floor:
        pivot = int(rest.diagonal().argmax())
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        columns.append(column)
    return np.array(columns).reshape(len(columns), len(matrix)).T


def _disjoint_pairs(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of n columns, as rounds in which each column occurs once."""
    ring = np.arange(n + n % 2)
    for _ in range(len(ring) - 1):
        left, right = ring[:len(ring) // 2], ring[:len(ring) // 2 - 1:-1]
        real = (left < n) & (right < n)
        yield left[real], right[real]
        ring[1:] = np.roll(ring[1:], 1)


def rotated_components(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of factor @ factor.T.

    Pairs of columns are turned until all are orthogonal to double precision.
    """
    columns = factor.astype(float)
    tolerance = np.finfo(float).eps * max(1, len(columns)) ** 0.5
    for _ in range(sweeps):
        worst = 0.0
        for left, right in _disjoint_pairs(columns.shape[1]):
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            open_ = np.abs(ab) > tolerance * np.sqrt(aa * bb)
            if not open_.any():
                continue
            worst = 1.0
            zeta = (bb - aa)[open_] / (2 * ab[open_])
            tangent = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta))
            cosine = 1 / np.hypot(1, tangent)
            sine, a, b = cosine * tangent, a[:, open_], b[:, open_]
            columns[:, left[open_]], columns[:, right[open_]] = cosine * a - sine * b, sine * a + cosine * b
        if not worst:
            break
    norms = np.sqrt((columns * columns).sum(0))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, columns[:, order] / norms[order]


class Whitening(NamedTuple):
    """What whitens a vector; ``axes`` are components divided by their standard deviation."""

    n: int
    sums: np.ndarray       # exact sums of the counted entries, for each dimension
    axes: np.ndarray       # dimensions x components
    explained: np.ndarray  # each component's part of the whole variance


def _counts(column: pa.Array) -> np.ndarray:
    """Vectors of a list column as rows of whole counts."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(flat * SCALE).astype(np.int64).reshape(len(column), -1) + SHIFT


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and has finite entries only."""
    return vectors.where(F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST_ENTRY, F.lit(False))))


def _totals(vectors: DataFrame, vector: str, value, dtype: str, size: int) -> np.ndarray:
    """Sum, over all batches, of the array that ``value`` makes of a batch's vectors.

    Each task sends one row for each of the array's entries, and Spark adds them up.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = value(_counts(batch.column(0))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([np.arange(len(total)), total], ["entry", "total"])

    rows = vectors.select(vector).mapInArrow(add, f"entry long, total {dtype}").groupBy("entry").agg(F.sum("total").alias("total")).collect()
    out = np.zeros(size, np.int64 if dtype == "long" else float)
    for row in rows:
        out[row["entry"]] = row["total"]
    return out


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn components from all usable vectors; None where there are none.

    Vectors must have one length.  Components without variance are left out, so there may
    be fewer than asked for, and none for a single vector or equal ones.
    """
    vectors = usable(vectors, vector)
    shape = vectors.agg(F.count("*").alias("n"), F.min(F.size(vector)).alias("least"), F.max(F.size(vector)).alias("most")).first()
    if not shape["n"]:
        return None
    size = shape["most"]
    if shape["least"] != size:
        raise ValueError(f"vectors have {shape['least']} to {size} entries; one length is needed")
    n, sums = shape["n"], _totals(vectors, vector, lambda x: x.sum(0), "long", size)
    mean = sums / n

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _totals(vectors, vector, scatter, "double", size * size).reshape(size, size) / n
    values, axes = rotated_components(pivoted_cholesky(covariance))
    values, axes = values[:components], axes[:, :components]
    return Whitening(n, sums, axes / np.sqrt(values), values / np.trace(covariance))


def identity_error(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """Largest entry, without sign, of the whitened vectors' covariance minus the identity."""
    size, mean = model.axes.shape[1], model.sums / model.n

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ model.axes
        return np.vstack([white.T @ white, white.sum(0)])

    found = _totals(usable(vectors, vector), vector, moments, "double", (size + 1) * size).reshape(size + 1, size) / model.n
    return float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whiten every usable vector; one row for each vector and component.

    A vector's entries c count as floor(1024 c) + 100000.  Added to the other columns, and
    replacing columns of these names: ``component`` from 1, by falling variance; ``n``, the
    number of usable vectors; ``deviation``, the sum over dimensions of (n x - sum of x)^2,
    exact, or null where it exceeds a long; ``whitened``, the centred vector's projection
    over the component's standard deviation; ``explained``, the component's part of the
    variance; ``identity_error``, see the function of that name.  Rows whose vector is null
    or has null, infinite or NaN entries (or such beyond 2^40) are left out.  Repeated rows
    count each time.  Without variance there are no components, hence no rows.
    """
    vectors = vectors.drop(*RESULTS)
    names = [name for name in vectors.columns if name != vector]
    schema = with_columns(vectors, names, "component int, n long, deviation long, whitened double, explained double, identity_error double")
    model = fit_whitening(vectors, vector, components)
    if model is None or not model.axes.shape[1]:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, axes, explained = model
    size, error, mean = axes.shape[1], identity_error(vectors, model, vector), sums / n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, rows = _counts(batch.column(vector)), batch.num_rows
            fits = ((n * (x - mean)) ** 2).sum(1) < 2.0 ** 63 * 0.999
            deviation = pa.array(((n * x - sums) ** 2).sum(1), mask=~fits)
            each = pa.array(np.repeat(np.arange(rows), size))
            yield pa.record_batch(
                [*(batch.column(name).take(each) for name in names), np.tile(np.arange(1, size + 1, dtype=np.int32), rows), np.full(rows * size, n),
                 deviation.take(each), ((x - mean) @ axes).ravel(), np.tile(explained, rows), np.full(rows * size, error)], [*names, *RESULTS])

    return usable(vectors, vector).select(*names, vector).mapInArrow(project, schema)
