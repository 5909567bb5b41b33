"""Whiten embeddings: centre them and give each principal component the same variance.

Two small sums over all vectors, the mean and then the covariance of centred vectors, decide
everything; the components are broadcast and applied to one batch after another. Vectors never
leave their task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spectral import eigenvectors
from tillroll.llm.vectors import finite_vectors, scaled_floor

# Components with less of the variance than this hold nothing but rounding errors.
NO_VARIANCE = 1e-13


@dataclass(frozen=True)
class Grid:
    """Components become whole numbers, ``floor(scale * component) + offset``, so that their sums are exact."""

    scale: int = 64
    offset: int = 1_000_000


def _wrapped(number: int) -> np.int64:
    """The lowest 64 bits: with them, a sum is exact whenever its result fits, whatever came between."""
    return np.int64((number + 2**63) % 2**64 - 2**63)


@dataclass(frozen=True)
class Centre:
    """Number and exact sums of all vectors on the grid."""

    grid: Grid
    count: int
    sums: list[int]

    def deviations(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectors less the mean; and times the count, exactly, with a rough value that can't overflow."""
        x = scaled_floor(matrix, self.grid.scale) + self.grid.offset
        mean = np.array([s / self.count for s in self.sums])
        exact = x * np.int64(self.count) - np.array([_wrapped(s) for s in self.sums])
        rough = (x - mean) * self.count
        return np.where(np.abs(rough) < 2.0**62, exact, rough) / self.count, exact, rough


@dataclass(frozen=True)
class Whitening:
    """How to whiten vectors of one length, and what was measured over those it was made from."""

    centre: Centre
    axes: np.ndarray  # a column per component, divided by its standard deviation
    explained: list[float]  # share of the variance of each component
    identity_error: float = 0.0

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return self.centre.deviations(matrix)[0] @ self.axes


def _usual_length(vectors: DataFrame) -> int:
    """The most common number of components, the larger of equally common ones; 0 without vectors."""
    sizes = vectors.where("vector is not null").groupBy(F.size("vector").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return most["size"] if most else 0


def _centre(vectors: DataFrame, dimension: int, grid: Grid) -> Centre:
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, high, low = 0, np.zeros(dimension, np.int64), np.zeros(dimension, np.int64)
        for _, matrix in finite_vectors(batches, dimension):
            x = scaled_floor(matrix, grid.scale) + grid.offset
            count += len(x)
            high += (x >> 31).sum(axis=0)
            low += (x & (2**31 - 1)).sum(axis=0)
        if count:
            yield pa.record_batch([np.arange(dimension), np.full(dimension, count), high, low], ["place", "n", "high", "low"])

    parts = vectors.mapInArrow(sums, "place long, n long, high long, low long")
    rows = parts.groupBy("place").agg(F.sum("n"), F.sum("high").alias("high"), F.sum("low").alias("low")).orderBy("place").collect()
    return Centre(grid, rows[0][1] if rows else 0, [(r.high << 31) + r.low for r in rows])


def _covariance(vectors: DataFrame, dimension: int, count: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Covariance of ``centred(vectors)``, which have ``size`` components and the mean 0."""
    rows, columns = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in finite_vectors(batches, dimension):
            x = centred(matrix)
            total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.record_batch([np.arange(len(rows)), total[rows, columns]], ["cell", "value"])

    cells = vectors.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    full = np.zeros((size, size))
    at = cells.column("cell").to_numpy()
    full[rows[at], columns[at]] = full[columns[at], rows[at]] = cells.column("value").to_numpy() / count
    return full


def fit(vectors: DataFrame, components: int = 32, grid: Grid = Grid()) -> Whitening | None:
    """The whitening of all ``vectors`` (``id``, ``vector``) by their first ``components``; None without any.

    Reads all vectors of the most common length whose components are all finite. The driver holds
    one matrix with as many rows and columns as the vectors have components.
    """
    dimension = _usual_length(vectors)
    centre = _centre(vectors, dimension, grid)
    if not centre.count:
        return None
    values, axes = eigenvectors(_covariance(vectors, dimension, centre.count, lambda x: centre.deviations(x)[0], dimension))
    total = values.sum()
    varied = values > NO_VARIANCE * total
    deviation = np.sqrt(np.where(varied, values, np.inf))[:components]
    explained = (np.where(varied, values, 0) / total if total > 0 else np.zeros(dimension))[:components]
    found = Whitening(centre, axes[:, :components] / deviation, explained.tolist())
    size = len(explained)
    measured = _covariance(vectors, dimension, centre.count, found.apply, size)
    error = np.abs(measured - np.diag(varied[:size].astype(float))).max()
    return Whitening(centre, found.axes, found.explained, float(error))


def whiten(vectors: DataFrame, found: Whitening | None) -> DataFrame:
    """Whitened ``vectors`` (``id``, ``vector``): ``id``, ``deviation`` and ``whitened``, a double per component.

    ``deviation`` is the squared distance from the mean on the grid, times the squared number of
    vectors: an exact whole number, or null where it needs more than 64 bits. A component without
    any variance is 0 for all. Vectors that are null, hold null or non-finite components or have
    another length than those of ``found`` are left out. Repeated rows and ids count each time.
    """
    kind = vectors.schema["id"].dataType.simpleString()
    schema = f"id {kind}, deviation long, whitened array<double>"
    if found is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = vectors.sparkSession.sparkContext.broadcast(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = shared.value
        size = len(found.explained)
        for ids, matrix in finite_vectors(batches, len(found.centre.sums)):
            centred, exact, rough = found.centre.deviations(matrix)
            fits = (rough**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            whitened = (centred @ found.axes).ravel()
            yield pa.record_batch(
                [ids, pa.array((exact * exact).sum(axis=1), mask=~fits),
                 pa.ListArray.from_arrays(np.arange(0, len(whitened) + 1, size, dtype=np.int32), whitened)],
                ["id", "deviation", "whitened"],
            )

    return vectors.mapInArrow(run, schema)
