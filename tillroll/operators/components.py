"""Connected components of an undirected graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stage


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours.

    Written out so that the join back to the edges shuffles both sides plainly: adaptive
    execution can then split a node with very many edges over several tasks.
    """
    return stage(edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least-neighbours")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``: longs or strings).

    Returns ``node`` and ``component``, with one row for each node that has an edge to another;
    self-loops, repeated and null edges count for nothing.

    Each round links all larger neighbours of a node to its smallest one, then all smaller
    neighbours likewise. Every component becomes a star around its smallest node in a number
    of rounds that grows with the logarithm of its size. Edges never pass through the driver;
    each round is written to the shared folder.
    """
    edges = stage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stage(
            both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(),
            "large-star",
        )
        least = _least_neighbour(large)
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        after = stage(small.select("e.*").where("a <> b").distinct(), "small-star")
        # A star forest is unchanged by a round.
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = after
