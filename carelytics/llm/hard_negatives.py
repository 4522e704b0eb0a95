"""Find the rows that are nearly as close to an anchor as its own kind.

Anchors are joined to spanning trees, a thousand to a tree, whose edges link
near anchors.  The score of a row at an anchor lies within its score at the
parent, plus or minus the length of the edge times the length of the row's
vector.  Only rows whose bounds overlap the window of scores that still
matters at an anchor are scored there.

Trees go to the executors some megabytes at a time, and every task keeps only
the best few rows for each anchor, so neither memory nor the shuffle depends
on how many rows are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelytics.llm.storage import shared_folder
from carelytics.llm.vectors import in_blocks, most_components, usable, whole_numbers

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
SCALE = 256
ANCHORS_PER_TREE = 1024
ROWS_PER_BLOCK = 4096
BYTES_SENT_AT_ONCE = 1 << 25
NO_SCORE = -(1 << 54)
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Tree(NamedTuple):
    """Anchors in an order that puts every parent before its children."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray


def spanning_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """Shortest tree over all anchors, grown from the first by the nearest anchor outside."""
    n = len(ids)
    order, parents = np.zeros(n, np.int64), np.zeros(n, np.int64)
    edges, apart, link = np.zeros(n), np.full(n, np.inf), np.zeros(n, np.int64)
    outside = np.ones(n, bool)
    for i in range(n):
        new = int(np.argmin(np.where(outside, apart, np.inf))) if i else 0
        order[i], parents[i], edges[i] = new, link[new], np.sqrt(apart[new]) if i else 0
        outside[new] = False
        distance = ((vectors - vectors[new]) ** 2).sum(1)
        nearer = outside & (distance < apart)
        apart[nearer], link[nearer] = distance[nearer], i
    return Tree(ids[order], labels[order], vectors[order], parents, edges)


class Block(NamedTuple):
    """Rows to compare with anchors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _blocks(batches: Iterator[pa.RecordBatch], dims: int, rows: int = ROWS_PER_BLOCK) -> Iterator[Block]:
    for batch in in_blocks(batches, rows):
        yield Block(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(),
                    whole_numbers(batch.column("vector"), dims, SCALE))


def in_window(tree: Tree, block: Block, same_label: bool, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Rows of the block that may score from ``low`` to ``high`` at an anchor, with their scores.

    ``low`` and ``high`` have a value for each anchor.
    """
    lengths = np.sqrt((block.vectors ** 2).sum(1))
    below, above = np.empty((2, len(tree.ids), len(block.ids)))
    for i, (label, vector, parent, edge) in enumerate(zip(tree.labels, tree.vectors, tree.parents, tree.edges, strict=True)):
        if i:
            reach = edge * lengths * (1 + 1e-9) + 1
            below[i], above[i] = below[parent] - reach, above[parent] + reach
        else:
            below[i], above[i] = -np.inf, np.inf
        wanted = (above[i] >= low[i]) & (below[i] <= high[i])
        # the first anchor is scored for all rows, since every other bound starts from it
        rows = np.flatnonzero(wanted & ((block.labels == label) == same_label)) if i else np.arange(len(block.ids))
        scores = block.vectors[rows] @ vector
        below[i, rows] = above[i, rows] = scores
        if not i:
            kept = (block.labels == label) == same_label
            rows, scores = rows[kept], scores[kept]
        yield i, rows, scores.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, held: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` of some rows and those held so far: highest score, then lowest id."""
    scores, ids = np.concatenate([held[0], scores]), np.concatenate([held[1], ids])
    order = np.lexsort((ids, -scores))[:n]
    return scores[order], ids[order]


def _plant(dims: int):
    schema = pa.schema([(name, pa.binary()) for name in Tree._fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, dims, ANCHORS_PER_TREE):
            tree = spanning_tree(*block)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in tree], schema=schema)
    return run


def _tree(row, dims: int) -> Tree:
    read = lambda name, kind: np.frombuffer(row[name], kind)
    return Tree(read("ids", np.int64), read("labels", np.int64), read("vectors", np.float64).reshape(-1, dims),
                read("parents", np.int64), read("edges", np.float64))


NOTHING = np.zeros(0, np.int64), np.zeros(0, np.int64)


def _nearest_of_kind(trees, dims: int):
    """Each task's best rows with the label of an anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[NOTHING] * len(tree.ids) for tree in trees.value]
        # once enough rows are held for an anchor, lower scores no longer matter
        lows = [np.full(len(tree.ids), -np.inf) for tree in trees.value]
        for block in _blocks(batches, dims):
            for tree, best, low in zip(trees.value, held, lows, strict=True):
                for i, rows, scores in in_window(tree, block, True, low, np.full(len(low), np.inf)):
                    other = (block.ids[rows] != tree.ids[i]) & (scores >= low[i])
                    if other.any():
                        best[i] = _best(scores[other], block.ids[rows[other]], best[i], POSITIVES)
                        if len(best[i][0]) == POSITIVES:
                            low[i] = best[i][0][-1]
        for tree, best in zip(trees.value, held, strict=True):
            several = [len(scores) for scores, _ in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(tree.ids, several)), pa.array(np.concatenate([ids for _, ids in best])),
                 pa.array(np.concatenate([scores for scores, _ in best]))], ["anchor_id", "positive_id", "positive_score"])
    return run


def _negatives(trees, positives, dims: int):
    """Each task's best rows of other labels for each anchor and positive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores_of, ids_of = positives.value
        least = -(-LEAST_PERCENT * scores_of // 100)
        lows = np.where(least <= scores_of, least, np.iinfo(np.int64).max)
        held: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for block in _blocks(batches, dims):
            start = 0
            for tree in trees.value:
                low, high = (x[start:start + len(tree.ids)] for x in (lows, scores_of))
                for i, rows, scores in in_window(tree, block, False, low.min(1), high.max(1)):
                    for j in np.flatnonzero(low[i] <= high[i]):
                        fit = (scores >= low[i, j]) & (scores <= high[i, j])
                        if fit.any():
                            key = start + i, int(j)
                            held[key] = _best(scores[fit], block.ids[rows[fit]], held.get(key, NOTHING), NEGATIVES)
                            if len(held[key][0]) == NEGATIVES:
                                low[i, j] = held[key][0][-1]
                start += len(tree.ids)
        anchors = np.concatenate([tree.ids for tree in trees.value])
        rows = [(anchors[i], ids_of[i, j], scores_of[i, j], j, negative, score)
                for (i, j), (scores, ids) in held.items() for score, negative in zip(scores, ids, strict=True)]
        names = ["anchor_id", "positive_id", "positive_score", "place", "negative_id", "negative_score"]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)
    return run


def _first(found: DataFrame, keys: list[str], kind: str, n: int) -> DataFrame:
    """Number the rows of each key by score, and keep ``n``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Column, vector: str = "embedding") -> DataFrame:
    """For every anchor and each of its positives, the closest rows of other labels.

    ``rows`` has ``vec_id``, an integer ``label`` and the vectors; other columns
    are ignored.  Components become ``floor(256 * x)``, and the score of two rows
    is their inner product.  The positives of an anchor are the 5 other rows of
    its label that score highest there.  Its negatives for a positive are the
    5 rows of other labels that score highest among those with 80 to 100 per
    cent of the positive's score.  Among equal scores the smaller id is first.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both
    scores; a positive without negatives has no row.

    Rows without an id, a label or a vector, or with a null or non-finite
    component, take no part.  Shorter vectors count as ending in zeros.  Rows
    that share an id are candidates each, and one anchor together: the first by
    label and vector.
    """
    spark = rows.sparkSession
    kept = (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                        F.col(vector).alias("vector"), is_anchor.alias("anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("vector")))
    dims = max(1, most_components(kept, "vector"))
    anchors = kept.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("x")).select("vec_id", "x.label", "x.vector")
    trees = anchors.repartitionByRange(max(1, anchors.count() // ANCHORS_PER_TREE), "label", "vec_id").mapInArrow(
        _plant(dims), ", ".join(f"{name} binary" for name in Tree._fields))
    out = shared_folder(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(f"{out}/part=-1")
    candidates = kept.select("vec_id", "label", "vector")
    for part, sent in enumerate(_some_at_once(trees.toLocalIterator(), dims)):
        found = _negatives_at(candidates, sent, dims)
        found.write.parquet(f"{out}/part={part}")
    return spark.read.schema(RESULT).parquet(out).drop("part")


def _some_at_once(trees: Iterator, dims: int) -> Iterator[list[Tree]]:
    """Lists of trees that are small enough to be sent to all executors."""
    held, size = [], 0
    for row in chain(trees, [None]):
        if row is None or size + len(row.vectors) > BYTES_SENT_AT_ONCE:
            if held:
                yield held
            held, size = [], 0
        if row is not None:
            held.append(_tree(row, dims))
            size += len(row.vectors)


def _negatives_at(candidates: DataFrame, trees: list[Tree], dims: int) -> DataFrame:
    """Hard negatives of the anchors in some trees."""
    send = candidates.sparkSession.sparkContext.broadcast
    sent = send(trees)
    near = candidates.mapInArrow(_nearest_of_kind(sent, dims), "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive", POSITIVES).toArrow()
    anchors = np.concatenate([tree.ids for tree in trees])
    order = np.argsort(anchors)
    row = order[np.searchsorted(anchors[order], near.column("anchor_id").to_numpy())]
    scores, ids = np.full((len(anchors), POSITIVES), NO_SCORE), np.zeros((len(anchors), POSITIVES), np.int64)
    place = near.column("rank").to_numpy() - 1
    scores[row, place], ids[row, place] = near.column("positive_score").to_numpy(), near.column("positive_id").to_numpy()
    found = candidates.mapInArrow(
        _negatives(sent, send((scores, ids)), dims),
        "anchor_id long, positive_id long, positive_score long, place long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "place"], "negative", NEGATIVES).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
