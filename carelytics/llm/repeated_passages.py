"""Remove passages that an earlier document already holds.

Every word position starts a suffix of its document.  In the suffix tree over
all documents, a passage of ``min_words`` words that occurs again is an inner
node at that depth, and the leaves below it are its occurrences.  The tree is
never built whole: suffixes are split by a prefix of their path label into
groups that fit in memory, and each group finds its own deep nodes.

A path label down to the depth that counts is kept as a 64-bit hash of its
words, since the words themselves would be many times the input.  Before
suffixes leave their task, occurrences that a smaller document in the same
block already covers are settled there, so a passage that a third of all
documents share sends one entry per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.storage import documents
from carelytics.llm.wordhash import hash_runs, hash_words, pack, text_slices, unpack

MIN_WORDS = 13
SUFFIXES_PER_BLOCK = 1 << 21

_LEAVES = "part int, block long, n long, labels binary, places binary, docs long, ids binary, keys binary, firsts binary"
_FOUND = "block long, n long, places binary, docs long, keys binary, firsts binary"
_LEAVES_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("n", pa.int64()), ("labels", pa.binary()),
                           ("places", pa.binary()), ("docs", pa.int64()), ("ids", pa.binary()),
                           ("keys", pa.binary()), ("firsts", pa.binary())])
_FOUND_ARROW = pa.schema([("block", pa.int64()), ("n", pa.int64()), ("places", pa.binary()), ("docs", pa.int64()),
                          ("keys", pa.binary()), ("firsts", pa.binary())])
_CUTS_ARROW = pa.schema([("doc_key", pa.int64()), ("cuts", pa.binary())])


def _runs(labels: np.ndarray) -> np.ndarray:
    """First index of each run of equal values."""
    return np.flatnonzero(np.concatenate([[True], labels[1:] != labels[:-1]])) if len(labels) else np.zeros(0, np.int64)


def _block_rows(block: int, labels: np.ndarray, places: np.ndarray, ids: np.ndarray, keys: np.ndarray,
                firsts: np.ndarray, parts: int) -> Iterator[dict]:
    """Settle repeats within a block and deal out the rest by label prefix."""
    order = np.argsort(labels, kind="stable")
    labels, places = labels[order], places[order]
    doc = np.searchsorted(firsts, places, "right") - 1
    own = ids[doc]
    starts = _runs(labels)
    least = np.repeat(np.minimum.reduceat(own, starts), np.diff(starts, append=len(labels))) if len(starts) else own
    settled = own > least
    yield {"part": block % parts, "block": block, "n": int(settled.sum()), "labels": None,
           "places": pack(np.sort(places[settled]), True), "docs": len(keys), "ids": None,
           "keys": pack(keys), "firsts": pack(firsts, True)}
    labels, places, doc = labels[~settled], places[~settled], doc[~settled]
    part = ((labels >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    bounds = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    for i in np.flatnonzero(np.diff(bounds)):
        here = slice(bounds[i], bounds[i + 1])
        some = np.unique(doc[here])
        yield {"part": int(i), "block": block, "n": int(bounds[i + 1] - bounds[i]), "labels": pack(labels[here], True),
               "places": pack(places[here]), "docs": len(some), "ids": pack(ids[some]), "keys": None,
               "firsts": pack(firsts[some], True)}


def _suffixes(min_words: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, blocks = TaskContext.get().partitionId(), 0
        held: list[tuple] = []
        words_held = suffixes = 0

        def flush() -> pa.RecordBatch:
            labels, places, ids, keys, firsts = (np.concatenate(x) for x in zip(*held, strict=True))
            rows = list(_block_rows((partition << 24) + blocks, labels, places, ids, keys, firsts, parts))
            return pa.RecordBatch.from_pylist(rows, _LEAVES_ARROW)

        for batch in batches:
            keys = batch.column("doc_key").to_numpy(zero_copy_only=False)
            ids = batch.column("order_id").to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_slices(batch.column("text")):
                words, first = hash_words(data, offsets)
                labels, at, _ = hash_runs(words, first, min_words)
                held.append((labels, (at + words_held).astype(np.uint32), ids[row:end], keys[row:end],
                             (first[:-1] + words_held).astype(np.uint32)))
                words_held += len(words)
                suffixes += len(labels)
                if suffixes >= SUFFIXES_PER_BLOCK:
                    yield flush()
                    held, words_held, suffixes, blocks = [], 0, 0, blocks + 1
        if held:
            yield flush()
    return run


def _deep_nodes(table: pa.Table) -> pa.Table:
    """Nodes of one subtree with leaves in several documents.

    Leaves in any but the smallest document are reported to their block.
    """
    rows = table.to_pylist()
    found = [{k: r[k] for k in _FOUND_ARROW.names} for r in rows if r["labels"] is None]
    leaves = [r for r in rows if r["labels"] is not None]
    if leaves:
        labels = np.concatenate([unpack(r["labels"], r["n"], np.uint64, True) for r in leaves])
        places = [unpack(r["places"], r["n"], np.uint32) for r in leaves]
        owner = np.concatenate([
            unpack(r["ids"], r["docs"], np.int64)[
                np.searchsorted(unpack(r["firsts"], r["docs"], np.uint32, True), p, "right") - 1]
            for r, p in zip(leaves, places, strict=True)])
        order = np.argsort(labels, kind="stable")
        starts = _runs(labels[order])
        least = np.minimum.reduceat(owner[order], starts)
        again = np.zeros(len(labels), bool)
        again[order] = owner[order] > np.repeat(least, np.diff(starts, append=len(labels)))
        at = 0
        for r, p in zip(leaves, places, strict=True):
            mine = np.sort(p[again[at:at + len(p)]])
            at += len(p)
            if len(mine):
                found.append({"block": r["block"], "n": len(mine), "places": pack(mine, True), "docs": None,
                              "keys": None, "firsts": None})
    return pa.Table.from_pylist(found, _FOUND_ARROW)


def _cuts(min_words: int):
    def run(table: pa.Table) -> pa.Table:
        """Word ranges to remove from each document of one block."""
        rows = table.to_pylist()
        head = next(r for r in rows if r["keys"] is not None)
        keys = unpack(head["keys"], head["docs"], np.int64)
        firsts = unpack(head["firsts"], head["docs"], np.uint32, True).astype(np.int64)
        starts = np.unique(np.concatenate([unpack(r["places"], r["n"], np.uint32, True) for r in rows])).astype(np.int64)
        if not len(starts):
            return _CUTS_ARROW.empty_table()
        doc = np.searchsorted(firsts, starts, "right") - 1
        fresh = np.concatenate([[True], (starts[1:] > starts[:-1] + min_words) | (doc[1:] != doc[:-1])])
        begin = starts[fresh]
        end = starts[np.concatenate([np.flatnonzero(fresh)[1:] - 1, [len(starts) - 1]])] + min_words
        doc = doc[fresh]
        spans = np.stack([begin - firsts[doc], end - firsts[doc]], 1).astype(np.int32)
        edges = np.append(_runs(doc), len(doc))
        return pa.table([pa.array(keys[doc[edges[:-1]]]),
                         pa.array([spans[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())],
                        schema=_CUTS_ARROW)
    return run


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS, parts: int | None = None) -> DataFrame:
    """Word ranges of each document that also start in a smaller document.

    ``docs`` has ``doc_key``, ``order_id`` and ``text``.  Returns ``doc_key``
    and ``cuts``: pairs of 32-bit integers, the first word of a range and the
    word after it.  ``parts`` is the number of subtree groups; by default as
    many as shuffle partitions, which size a group as they size a partition.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = docs.select("doc_key", "order_id", "text").mapInArrow(_suffixes(min_words, parts), _LEAVES)
    found = leaves.groupBy("part").applyInArrow(_deep_nodes, _FOUND)
    return found.groupBy("block").applyInArrow(_cuts(min_words), "doc_key long, cuts binary")


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"n_words": [], "n_removed": [], "kept_text": []}
        for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist(), strict=True):
            words = (text or "").encode().split()
            rows["n_words"].append(len(words))
            kept, at = words, 0
            if cuts:
                kept = []
                for begin, end in np.frombuffer(cuts, np.int32).reshape(-1, 2).tolist():
                    kept += words[at:begin]
                    at = end
                kept += words[at:]
            rows["n_removed"].append(len(words) - len(kept))
            rows["kept_text"].append(b" ".join(kept).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(rows["n_words"], pa.int64()), pa.array(rows["n_removed"], pa.int64()),
             pa.array(rows["kept_text"], pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each document without the passages that a smaller ``doc_id`` holds.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the
    remaining words joined by single spaces), one row for each row of
    ``docs``.  A null or empty text has no words.  A null ``doc_id`` counts as
    greater than all others.  Rows with the same ``doc_id`` don't remove each
    other's words.  Other columns are ignored.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        F.xxhash64("doc_id", "text").alias("doc_key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("order_id"))
    cuts = find_repeats(keyed, min_words).groupBy("doc_key").agg(F.max("cuts").alias("cuts"))
    return keyed.join(cuts, "doc_key", "left").select("doc_id", "text", "cuts").mapInArrow(
        _keep_rest, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after passages of 13 or more repeated words go."""
    kept = remove_repeats(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
