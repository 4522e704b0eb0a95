"""Identify languages by character models with interpolated Kneser-Ney smoothing.

Each language has a model of character sequences up to four letters.  A text
gets the language whose model needs the fewest bits per character.  The models
of all languages share sorted arrays of sequence hashes, so one binary search
finds a sequence's probability in every language.

The models are fitted on a bounded sample of labelled documents and broadcast;
their size depends on the sample, not on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelytics.llm.storage import documents
from carelytics.llm.wordhash import STEP, mix

ORDER = 4
DISCOUNT = 0.75
# Documents to fit on, shared out evenly between the languages.
SAMPLE_DOCUMENTS = 2000
SLICE_CHARS = 1 << 20
UNKNOWN = "und"


_LETTER = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letters(text: str) -> np.ndarray:
    """Code points in lower case, with one 0 for each run of other characters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    other = ~_LETTER[codes]
    codes = np.where(other, np.uint32(0), codes)
    return codes[~(other & np.concatenate([[True], other[:-1]]))] if len(codes) else codes


def sequences(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters that end at each position from ``size - 1``."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(STEP) + codes[i:len(codes) - size + 1 + i] + np.uint64(1)
    return mix(total)


class LanguageModels:
    """Log probabilities of character sequences in every language."""

    def __init__(self, samples: dict[str, list[str]]) -> None:
        self.languages = sorted(samples)
        if not samples:
            return
        codes = [np.concatenate([np.zeros(ORDER - 1, np.uint32), *[np.append(letters(t), np.zeros(ORDER, np.uint32))
                                                                   for t in samples[x]]]) for x in self.languages]
        self.hashes: list[np.ndarray] = []
        self.log_p: list[np.ndarray] = []
        self.log_back: list[np.ndarray] = []
        self.floor = -np.log(max(2, len(np.unique(np.concatenate(codes)))) + 1)
        lower: tuple[np.ndarray, np.ndarray] | None = None
        for size in range(1, ORDER + 1):
            grams, context, suffix, counts = self._counts(codes, size)
            lower_p = np.exp(self.floor) if lower is None else lower[1][np.searchsorted(lower[0], suffix)]
            heads, of = np.unique(context, return_inverse=True)
            total = np.stack([np.bincount(of, c, len(heads)) for c in counts.T], 1)
            kinds = np.stack([np.bincount(of, c > 0, len(heads)) for c in counts.T], 1)
            back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            p = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[of] + back[of] * lower_p
            self.hashes.append(grams)
            self.log_p.append(np.log(p).astype(np.float32))
            self.log_back.append((heads, np.log(back).astype(np.float32)))
            lower = grams, p

    @staticmethod
    def _counts(codes: list[np.ndarray], size: int) -> tuple[np.ndarray, ...]:
        """Distinct sequences with their first and last ``size - 1`` characters.

        The longest are counted as they occur, shorter ones by the number of
        characters that come before them.
        """
        parts = []
        for language, own in enumerate(codes):
            gram = sequences(own, size)
            if size < ORDER:
                wider = np.unique(sequences(own, size + 1), return_index=True)[1] + 1
                seen = np.unique(np.append(wider, 0))
            else:
                seen = np.arange(len(gram))
            some, first, n = np.unique(gram[seen], return_index=True, return_counts=True)
            at = seen[first]
            none = np.zeros(len(own) + 1, np.uint64)
            head = none[at] if size == 1 else sequences(own, size - 1)[at]
            tail = none[at] if size == 1 else sequences(own, size - 1)[at + 1]
            parts.append((some, head, tail, np.full(len(some), language), n))
        gram, head, tail, language, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        grams, first, of = np.unique(gram, return_index=True, return_inverse=True)
        counts = np.zeros((len(grams), len(codes)))
        counts[of, language] = n
        return grams, head[first], tail[first], counts

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each character, by language, given those before it."""
        out = np.zeros((len(codes), len(self.languages)), np.float32)
        open_ = np.arange(len(codes))
        padded = np.concatenate([np.zeros(ORDER - 1, np.uint32), codes])
        for size in range(ORDER, 0, -1):
            gram = sequences(padded, size)[ORDER - size:][open_]
            at = np.minimum(np.searchsorted(self.hashes[size - 1], gram), len(self.hashes[size - 1]) - 1)
            found = self.hashes[size - 1][at] == gram
            out[open_[found]] += self.log_p[size - 1][at[found]]
            open_ = open_[~found]
            if not len(open_):
                break
            heads, back = self.log_back[size - 1]
            context = sequences(padded, size - 1)[ORDER - size:][open_] if size > 1 else np.zeros(len(open_), np.uint64)
            at = np.minimum(np.searchsorted(heads, context), len(heads) - 1)
            known = heads[at] == context
            out[open_[known]] += back[at[known]]
        out[open_] += self.floor
        return out

    def rate(self, text: str) -> np.ndarray | None:
        """Mean log probability per character by language; None without letters."""
        codes = letters(text)
        if not codes.any():
            return None
        total = sum(self.score(codes[i:i + SLICE_CHARS]).sum(0, dtype=np.float64) for i in range(0, len(codes), SLICE_CHARS))
        return total / len(codes)


def sample_texts(labelled: DataFrame, size: int) -> dict[str, list[str]]:
    """Distinct texts of every language, an equal share of ``size`` or all it has.

    A language's share are the texts with the smallest hashes.
    """
    hashed = labelled.select("lang", "text", F.xxhash64("text").alias("hash"))
    counts = {r["lang"]: r["count"] for r in hashed.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = max(1, size // len(counts))
    # hashes are even, so a range for twice the share and some more holds the share
    ends = [x for lang, n in counts.items() for x in (
        F.lit(lang), F.lit(min(2**63 - 1, 2**64 * (2 * share + 40) // n - 2**63)))]
    few = hashed.where(F.col("hash") <= F.create_map(*ends)[F.col("lang")]).dropDuplicates(["lang", "hash"])
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    samples: dict[str, list[str]] = {}
    for row in few.withColumn("rank", rank).where(F.col("rank") <= share).orderBy("lang", "rank").toLocalIterator():
        samples.setdefault(row.lang, []).append(row.text)
    return samples


def fit_models(labelled: DataFrame) -> tuple[LanguageModels, float]:
    """Models from a sample of ``text`` and ``lang``, and the rejection limit.

    Every language gets an equal share of SAMPLE_DOCUMENTS, or all it has.
    A quarter as many further texts set the limit, 1.25 times the cross-entropy
    that one in a thousand of them exceeds.  Where no language has five texts,
    the fitted ones set it.
    """
    samples = sample_texts(labelled, SAMPLE_DOCUMENTS * 5 // 4)
    if not samples:
        return LanguageModels({}), 0.0
    further = [t for texts in samples.values() for t in texts[4::5]] or [t for texts in samples.values() for t in texts]
    samples = {lang: [t for i, t in enumerate(texts) if i % 5 < 4] for lang, texts in samples.items()}
    models = LanguageModels(samples)
    rates = [r.max() for t in further if (r := models.rate(t)) is not None]
    return models, -float(np.quantile(rates, 0.001)) * 1.25 if rates else 0.0


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Language of each text, learned from ``labelled`` (``text``, ``lang``).

    Returns all other columns of ``docs``, ``lang_pred``, ``score`` (how far
    the language leads, 0 to 1) and ``rejected``, true where no model fits the
    text.  A null text, or one without a letter, is ``und`` with score 0.
    """
    models, limit = fit_models(labelled.where("text is not null and lang is not null"))
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            best, score, rejected = [], [], []
            for text in batch.column("text").to_pylist():
                rate = models.rate(text) if text and models.languages else None
                if rate is None:
                    best.append(UNKNOWN), score.append(0.0), rejected.append(True)
                    continue
                top = int(rate.argmax())
                best.append(models.languages[top])
                score.append(float(1 / np.exp((rate - rate[top]) * min(len(text), 20)).sum()))
                rejected.append(bool(-rate[top] > limit))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(best, pa.string()), pa.array(score, pa.float64()),
                 pa.array(rejected, pa.bool_())], [*kept, "lang_pred", "score", "rejected"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name != "text")
    return docs.mapInArrow(run, f"{fields}lang_pred string, score double, rejected boolean")


def held_out() -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = documents(spark, folder)
    found = identify_languages(docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text"),
                               docs.where(~held_out()).select("text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")
