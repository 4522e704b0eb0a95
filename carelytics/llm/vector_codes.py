"""Compress vectors to four bytes by Lloyd's iterations over two trees.

Vectors are cut into four parts, and each part is named by the nearest of 256
entries in a codebook of its own.  Blocks of parts are kept as balanced trees.
In every round a tree over the entries meets them: the distances between two
boxes rule out entries for all parts in a box at once.  A box with one entry
left adds its sum to that entry as a whole; in the others, distances are
worked out in whole numbers, so the result is exact and the same on every run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.vectors import in_blocks, most_components, usable, whole_numbers
from carelytics.llm.wordhash import ranges
from carelytics.session import compute_once
from carelytics.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
ROWS_PER_TREE = 8192
ROWS_PER_LEAF = 32

TREES = pa.schema([("vec_id", pa.list_(pa.int64())), ("label", pa.list_(pa.int64())), ("points", pa.binary()),
                   ("places", pa.binary())])


def bounds_by_level(n: int, leaf: int) -> list[np.ndarray]:
    """Where the nodes of each level begin and end: halves of halves, down to ``leaf`` rows."""
    levels = [np.array([0, n])]
    while np.diff(levels[-1]).max() > leaf:
        at = levels[-1]
        levels.append(np.unique(np.concatenate([at, at[:-1] + np.diff(at) // 2])))
    return levels


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Order rows so that every node splits at the median of its widest component."""
    order = np.arange(len(points))
    for at in bounds_by_level(len(points), leaf)[:-1]:
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b - a > 1:
                here = points[order[a:b]]
                widest = np.argmax(here.max(0) - here.min(0))
                order[a:b] = order[a:b][np.argpartition(here[:, widest], (b - a) // 2)]
    return order


def boxes(points: np.ndarray, levels: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Least and greatest components in each node, level by level."""
    return [(np.minimum.reduceat(points, at[:-1]), np.maximum.reduceat(points, at[:-1])) for at in levels]


def candidates(points: np.ndarray, levels: list[np.ndarray], book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a leaf of ``points`` and an entry that may be the nearest to one of its rows.

    Both trees are descended together.  A pair of nodes is dropped if the least
    distance between their boxes exceeds the greatest distance of another pair
    with the same rows, so entries at equal distance all stay.
    """
    order = tree_order(book, 1)
    entry_levels = bounds_by_level(len(book), 1)
    rows, entries = boxes(points, levels), boxes(book[order], entry_levels)
    left = right = np.zeros(1, np.int64)
    for step in range(max(len(levels), len(entry_levels))):
        for_rows, for_entries = min(step, len(levels) - 1), min(step, len(entry_levels) - 1)
        if step:
            # a node's children lie where its bounds lie on the next level
            for side, level, at in ((0, for_rows, levels), (1, for_entries, entry_levels)):
                if level == step:
                    first = np.searchsorted(at[step], at[step - 1])
                    node = left if side == 0 else right
                    several = first[node + 1] - first[node]
                    child = ranges(first[node], several)
                    left, right = (child, np.repeat(right, several)) if side == 0 else (np.repeat(left, several), child)
        (low, high), (least, most) = rows[for_rows], entries[for_entries]
        low, high, least, most = low[left], high[left], least[right], most[right]
        nearest = (np.maximum(0, np.maximum(least - high, low - most)) ** 2).sum(1)
        farthest = (np.maximum(high - least, most - low) ** 2).sum(1)
        limit = np.full(len(levels[for_rows]) - 1, np.inf)
        np.minimum.at(limit, left, farthest)
        kept = nearest <= limit[left]
        left, right = left[kept], right[kept]
    return left, order[right]


def assign(points: np.ndarray, levels: list[np.ndarray], book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every row, the lowest among equals, and which leaves went to one as a whole."""
    leaf, entry = candidates(points, levels, book)
    order = np.lexsort((entry, leaf))
    entry, first = entry[order], np.searchsorted(leaf[order], np.arange(len(levels[-1])))
    single = np.diff(first) == 1
    nearest = np.repeat(entry[first[:-1]], np.diff(levels[-1]))
    sizes = (book ** 2).sum(1)
    for i in np.flatnonzero(~single):
        some, here = entry[first[i]:first[i + 1]], slice(levels[-1][i], levels[-1][i + 1])
        nearest[here] = some[np.argmin(sizes[some] - 2 * (points[here] @ book[some].T), axis=1)]
    return nearest, single


def _plant(dims: int):
    """Keep blocks of vectors as one tree for each part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, ROWS_PER_TREE):
            parts = np.split(whole_numbers(block.column("vector"), dims, SCALE), PARTS, axis=1)
            places = [tree_order(part, ROWS_PER_LEAF) for part in parts]
            points = np.stack([part[order] for part, order in zip(parts, places, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block.column("vec_id").to_pylist()], TREES.field("vec_id").type),
                 pa.array([block.column("label").to_pylist()], TREES.field("label").type),
                 pa.array([points.astype(np.int32).tobytes()], pa.binary()),
                 pa.array([np.stack(places).astype(np.int32).tobytes()], pa.binary())], schema=TREES)
    return run


def _points(row: dict, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
    points = np.frombuffer(row["points"], np.int32).astype(np.float64).reshape(PARTS, -1, width)
    return points, bounds_by_level(points.shape[1], ROWS_PER_LEAF)


def _sum_up(books: np.ndarray):
    """Sum and number of the parts nearest to each entry, as (slot, value) rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, entries, width = books.shape
        totals = np.zeros((PARTS, entries, width + 1), np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            parts, levels = _points(row, width)
            leaves = levels[-1]
            for total, points, book in zip(totals, parts, books, strict=True):
                counted = np.column_stack([points, np.ones(len(points))])
                sums = np.add.reduceat(counted, leaves[:-1]).astype(np.int64)
                nearest, single = assign(points, levels, book)
                np.add.at(total, nearest[leaves[:-1][single]], sums[single])
                rest = np.repeat(~single, np.diff(leaves))
                np.add.at(total, nearest[rest], counted[rest].astype(np.int64))
        slots = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(totals.reshape(-1)[slots])], ["slot", "value"])
    return run


def _name_parts(books: np.ndarray):
    """Code and squared distance of every vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            parts, levels = _points(row, books.shape[2])
            places = np.frombuffer(row["places"], np.int32).reshape(PARTS, -1)
            codes, errors = np.zeros((parts.shape[1], PARTS), np.uint8), np.zeros(parts.shape[1])
            for i, (points, book) in enumerate(zip(parts, books, strict=True)):
                nearest, _ = assign(points, levels, book)
                codes[places[i], i] = nearest
                errors[places[i]] += ((points - book[nearest]) ** 2).sum(1)
            digits = codes.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["vec_id"], pa.int64()), pa.array(row["label"], pa.int64()),
                 pa.array([digits[i:i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]), pa.array(errors.astype(np.int64))],
                ["vec_id", "label", "code", "error"])
    return run


def compress_vectors(rows: DataFrame, vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Four-byte codes of all usable vectors, and the codebooks that decode them.

    ``rows`` has ``vec_id``, an integer ``label`` and the vectors; other columns
    are ignored.  Components become ``floor(1024 * x)``.  The codebooks start as
    the parts of the vectors with the 256 smallest ids (all, if there are fewer)
    and are moved in four rounds; an entry that no part is nearest to stays.
    Returns ``vec_id``, ``label``, ``code`` (two hexadecimal digits a part) and
    the squared ``error``, and an array of parts, entries and components.

    Rows with a null vector, or a null or non-finite component, are left out.
    Shorter vectors count as ending in zeros.  Repeated rows each count.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       F.col(vector).alias("vector")).where(usable("vector"))
    dims = max(1, -(-most_components(rows, "vector") // PARTS)) * PARTS
    first = rows.select("vec_id", "vector").orderBy("vec_id", "vector").limit(ENTRIES).toArrow().column("vector").combine_chunks()
    books = np.stack(np.split(whole_numbers(first, dims, SCALE), PARTS, axis=1))
    trees = compute_once(rows.mapInArrow(_plant(dims), "vec_id array<long>, label array<long>, points binary, places binary"))
    for _ in range(ROUNDS if len(first) else 0):
        sums = (trees.select("points").mapInArrow(_sum_up(books), "slot long, value long")
                .groupBy("slot").agg(F.sum("value").alias("value")).toArrow())
        totals = np.zeros((PARTS, len(first), dims // PARTS + 1), np.int64)
        totals.reshape(-1)[sums.column("slot").to_numpy()] = sums.column("value").to_numpy()
        count = totals[:, :, -1:]
        books = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books).astype(np.float64)
    return trees.mapInArrow(_name_parts(books), "vec_id long, label long, code string, error long"), books


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all vectors of ``embeddings``, with their errors summed by label and a digest of the codebooks."""
    codes, books = compress_vectors(read_table(spark, folder, "embeddings"))
    codes = compute_once(codes)
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digest = hashlib.sha256(",".join(map(str, books.astype(np.int64).reshape(-1).tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
