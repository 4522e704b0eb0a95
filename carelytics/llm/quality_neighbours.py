"""Score quality by the labels of the nearest documents in latent space.

A text is counted as pairs of neighbouring character kinds, as hashed words and
as repeated words.  The counts of a bounded labelled sample are weighted by
rarity and reduced to a few latent dimensions by singular value decomposition.
Its vectors are broadcast; every document's cosine with each of them is
computed exactly, in blocks, and the nearest vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.languages import held_out
from carelytics.llm.storage import documents
from carelytics.llm.wordhash import hash_words, text_slices
from carelytics.sources.tables import read_table

# Labelled documents to fit on and to compare with.
SAMPLE_DOCUMENTS = 3000
DIMENSIONS = 48
NEIGHBOURS = 25
WORD_BUCKETS = 1024
SHARPNESS = 8

# Kinds of bytes: other, space, line end, a-z, A-Z, 0-9, stops, and each symbol that tables and markup use.
_KIND = np.zeros(256, np.int64)
for _kind, _bytes in enumerate([b" \t", b"\n\r", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:'\"?()-",
                                b"!", b"|", b"#$%&*", b"<>{}[]=/\\", bytes(range(128, 256))], 1):
    _KIND[list(_bytes)] = _kind
KINDS = 12


def count_features(column: pa.Array) -> np.ndarray:
    """One row of relative counts for each text."""
    out = []
    for row, end, data, offsets in text_slices(column):
        n = end - row
        doc = np.repeat(np.arange(n), np.diff(offsets))
        kind = _KIND[data]
        pair = kind[:-1] * KINDS + kind[1:]
        same = doc[:-1] == doc[1:]
        pairs = np.bincount(doc[:-1][same] * KINDS**2 + pair[same], minlength=n * KINDS**2).reshape(n, -1)
        words, first = hash_words(data, offsets, lower=True)
        owner = np.repeat(np.arange(n), np.diff(first))
        bucket = (words >> np.uint64(54)).astype(np.int64)
        hashed = np.bincount(owner * WORD_BUCKETS + bucket, minlength=n * WORD_BUCKETS).reshape(n, -1)
        again = np.bincount(owner[1:], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]), n) if len(words) else np.zeros(n)
        order = np.lexsort((words, owner))
        words, owner = words[order], owner[order]
        repeated = np.bincount(owner[1:], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]), n) if len(words) else np.zeros(n)
        size = np.maximum(np.diff(first), 1)[:, None]
        out.append(np.hstack([np.sqrt(pairs / np.maximum(np.diff(offsets), 1)[:, None]), 0.3 * np.sqrt(hashed / size),
                              again[:, None] / size, repeated[:, None] / size, 1 / np.sqrt(size)]))
    return np.vstack(out).astype(np.float32) if out else np.zeros((0, KINDS**2 + WORD_BUCKETS + 3), np.float32)


class LatentNeighbours:
    """Labelled documents as unit vectors in latent space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray) -> None:
        present = (counts > 0).mean(0) if len(counts) else np.zeros(counts.shape[1])
        self.weights = (1 + np.log(1 / np.maximum(present, 1 / max(1, len(counts))))).astype(np.float32)
        self.mean = (counts * self.weights).mean(0) if len(counts) else np.zeros(counts.shape[1], np.float32)
        centred = counts * self.weights - self.mean
        values, vectors = np.linalg.eigh(centred.T @ centred)
        self.axes = vectors[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
        self.labels = labels.astype(np.float32)
        self.known = self.place(counts)

    def place(self, counts: np.ndarray) -> np.ndarray:
        latent = (counts * self.weights - self.mean) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = self.place(counts) @ self.known.T
        nearest = np.argpartition(-cosine, min(NEIGHBOURS, cosine.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
        weight = np.maximum(np.take_along_axis(cosine, nearest, 1), 1e-6).astype(np.float64) ** SHARPNESS
        return (weight * self.labels[nearest]).sum(1) / weight.sum(1)


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Likelihood of label 1 for each text, from ``labelled`` (``text``, ``label``).

    Returns all other columns of ``docs`` and ``score``, 0 to 1.  A null text
    counts as empty, and an empty one is scored like the empty and shortest
    labelled texts.  At most SAMPLE_DOCUMENTS labelled rows are used.
    """
    rows = labelled.orderBy(F.xxhash64("text"), "label").limit(SAMPLE_DOCUMENTS).collect()
    model = LatentNeighbours(count_features(pa.array([r.text for r in rows], pa.string())), np.array([r.label for r in rows]))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.vote(count_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(score, pa.float64())], [*kept, "score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name != "text")
    return docs.mapInArrow(run, f"{fields}score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    docs = documents(spark, folder)
    marked = read_table(spark, folder, "labels").where(~held_out() & F.col("quality").isNotNull())
    total = marked.count()
    # the sample is drawn before texts are read, so only its own few thousand rows are joined
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < min(1.0, 1.2 * SAMPLE_DOCUMENTS / max(1, total)) * (1 << 20))
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(chosen.select("doc_id", F.col("quality").alias("label"))), "doc_id").select("text", "label")
    scored = score_quality(docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text"), labelled)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
