"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.session import compute_once


LINKS_IN_ONE_TASK = 1 << 20


def _join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Smallest node reachable from each node, for links that one task holds."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            x, y = root(parent.setdefault(a, a)), root(parent.setdefault(b, b))
            parent[max(x, y)] = min(x, y)
    yield pa.RecordBatch.from_arrays([pa.array([*parent], pa.int64()), pa.array([root(x) for x in [*parent]], pa.int64())], ["node", "component"])


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and the sum of their hashes, the same for the same edges in any order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, in_one_task: int = LINKS_IN_ONE_TASK) -> DataFrame:
    """Smallest node reachable from each node of ``links`` (``a``, ``b``).

    Returns ``node`` and ``component`` for every node that has a link.  Up to
    ``in_one_task`` links are joined up by one task, more of them in rounds.  Each
    round points every node's neighbours at the smallest node among them, and
    that node at itself; the number of rounds grows with the logarithm of the
    longest chain.  Every round is written to the shared checkpoint folder.
    """
    edges = compute_once(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _fingerprint(edges)
    if before[0] <= in_one_task:
        return edges.select(F.col("a").cast("long"), F.col("b").cast("long")).coalesce(1).mapInArrow(_join_up, "node long, component long")
    while True:
        # every larger neighbour of a node is pointed at its smallest neighbour
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(least, "a").where("b <> low")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # every smaller neighbour, and the node itself, likewise
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))).distinct())
        edges = compute_once(small)
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
