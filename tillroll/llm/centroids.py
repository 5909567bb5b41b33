"""Cluster vectors around centroids, in whole numbers, by looking distances up in tables.

Components become whole numbers, so few different ones occur in each dimension. Each round
tabulates the squared difference between every occurring number and every centroid; a vector's
distance is then the sum of one table entry per dimension. All results are exact and don't depend
on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.vectors import finite_vectors, scaled_floor
from tillroll.session import stage

# Vectors that share their lists of occurring numbers.
BLOCK_VECTORS = 8192
# Larger numbers count as this, so that distances fit into 64 bits.
LARGEST = 2.0**27


def _as_blocks(dimension: int, scale: int):
    """Packs vectors into blocks: per dimension the occurring numbers, and each vector's places among them."""

    def packed(ids: list[pa.Array], parts: list[np.ndarray]) -> pa.RecordBatch:
        x = np.vstack(parts)
        occurring, codes = zip(*(np.unique(column, return_inverse=True) for column in x.T))
        one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
        sizes = np.array([len(o) for o in occurring], np.int32)
        return pa.record_batch(
            [one(pa.concat_arrays(ids)), pa.array([np.array(codes, np.uint16).tobytes()]), one(sizes), one(np.concatenate(occurring))],
            ["ids", "codes", "sizes", "numbers"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0
        for names, matrix in finite_vectors(batches, dimension):
            for start in range(0, len(matrix), BLOCK_VECTORS):
                part = scaled_floor(matrix[start : start + BLOCK_VECTORS], scale, LARGEST)
                if held + len(part) > BLOCK_VECTORS:
                    yield packed(ids, parts)
                    ids, parts, held = [], [], 0
                ids.append(names.slice(start, len(part)))
                parts.append(part)
                held += len(part)
        if held:
            yield packed(ids, parts)

    return run


class _Block:
    """One block, read again."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        sizes = batch.column(2)[row].values.to_numpy()
        self.numbers = batch.column(3)[row].values.to_numpy()
        starts = np.cumsum(sizes) - sizes
        self.dimension = np.repeat(np.arange(len(sizes)), sizes)
        # A row per dimension: where each vector's number stands among all numbers.
        self.places = np.frombuffer(batch.column(1)[row].as_buffer(), np.uint16).reshape(len(sizes), -1) + starts[:, None]
        self.ids = batch.column(0)[row].values

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
        table = (self.numbers - centroids[:, self.dimension]) ** 2
        distances = np.zeros((len(centroids), self.places.shape[1]), np.int64)
        for total, squares in zip(distances, table):
            for places in self.places:
                total += squares[places]
        best = distances.argmin(axis=0)
        return best, distances[best, np.arange(len(best))]

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Per cluster, the sum of its vectors."""
        sums = np.zeros((clusters, len(self.places)), np.int64)
        for c in np.unique(cluster):
            sums[c] = self.numbers[self.places[:, cluster == c]].sum(axis=1)
        return sums


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield _Block(batch, row)


def _totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Per cluster around ``centroids``: its vectors, their summed distance and their sum."""
    clusters, dimension = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, near, sums = np.zeros(clusters, np.int64), np.zeros(clusters, np.int64), np.zeros(centroids.shape, np.int64)
        for block in _blocks(batches):
            cluster, distance = block.nearest(centroids)
            np.add.at(near, cluster, distance)
            count += np.bincount(cluster, minlength=clusters)
            sums += block.sums(cluster, clusters)
        # Count and distance stand before the sums of the dimensions.
        cells = np.column_stack([count, near, sums]).ravel()
        yield pa.record_batch([np.arange(len(cells)), cells], ["cell", "value"])

    parts = blocks.mapInArrow(run, "cell long, value long").where("value <> 0")
    cells = np.zeros((clusters, dimension + 2), object)
    for cell, value in parts.groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():
        cells[divmod(cell, dimension + 2)] = int(value)
    return cells[:, 0], cells[:, 1].tolist(), cells[:, 2:]


def _first_centroids(vectors: DataFrame, clusters: int, dimension: int, scale: int, seed: str) -> np.ndarray:
    """Vectors whose ids have the smallest digests, in that order; those without an id come last."""
    component = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    usable = vectors.where((F.size("vector") == dimension) & F.forall("vector", component))
    digest = F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    first = usable.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).collect()
    return scaled_floor(np.array([r.vector for r in first], np.float64).reshape(len(first), dimension), scale, LARGEST)


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimension: int = 64, scale: int = 1024, seed: str = "3:") -> DataFrame:
    """The cluster of each of ``vectors`` (``id``, ``vector``) after ``rounds`` of moving the centroids.

    Components count as ``floor(scale * component)``. The first centroids are the vectors whose ids
    have the smallest SHA-256 digests after ``seed``. Each round takes every vector to its nearest
    centroid, the lower number of equally near ones, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays.

    Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (the
    sum of distances in the cluster and in all, null beyond 64 bits) and ``centroid_sha256`` (of
    its numbers as text, joined by commas). Leaves out vectors that are null, have another length
    or hold a null or non-finite component. With fewer vectors than ``clusters``, each starts one.
    Repeated rows and ids count each time; without any vector the result is empty.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["id"].dataType.simpleString()
    centroids = _first_centroids(vectors, clusters, dimension, scale, seed)
    blocks = stage(vectors.mapInArrow(_as_blocks(dimension, scale), f"ids array<{kind}>, codes binary, sizes array<int>, numbers array<long>"), "vector-blocks")
    if not len(centroids):
        return spark.createDataFrame([], f"id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        count, _, sums = _totals(blocks, centroids)
        centroids = np.array([s // n if n else c for n, s, c in zip(count, sums, centroids)], np.int64)
    _, near, _ = _totals(blocks, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            cluster, distance = block.nearest(centroids)
            yield pa.record_batch([block.ids, pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    fitting = lambda n: n if n < 2**63 else None
    facts = spark.createDataFrame(
        [(i, fitting(near[i]), fitting(sum(near)), hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row per cluster.
    found = blocks.mapInArrow(assigned, f"id {kind}, cluster int, distance long").join(F.broadcast(facts), "cluster")
    return found.select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
