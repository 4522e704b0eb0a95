"""Pack tokenised documents into sequences of one length with little padding.

Full windows are cut from long documents first.  The remainders of a block of
documents are then dealt into windows by multiway differencing (Karmarkar and
Karp): every remainder starts as a partition of its own, and the two partial
partitions with the greatest imbalance are merged again and again, the fullest
window of one with the emptiest of the other.  The windows come out nearly
equal; if one exceeds the capacity, their number is raised and the block dealt
anew.
"""

from __future__ import annotations

import heapq
import json
import os
import zlib
from bisect import insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.storage import bound_batches, documents

CAPACITY = 2048
END_OF_TEXT = 1
REMAINDERS_PER_BLOCK = 2048

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")
_PIECES_ARROW = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                                     "sequence_id", "offset")] + [("ids", pa.binary())])
# the split pattern that belongs to the byte-level vocabulary
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def byte_level_encoding(vocabulary: str) -> tiktoken.Encoding:
    """Byte-level BPE encoder from a ``tokenizers`` JSON file's vocabulary.

    Ids ascend in the order of the merges, so they serve as ranks.  The file's
    added tokens, such as <|endoftext|>, are special tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        stored = json.load(file)
    special = {x["content"]: x["id"] for x in stored.get("added_tokens", [])}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def slow_encoding(vocabulary: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(vocabulary)


def ids_of(text: str, vocabulary: str) -> list[int]:
    """Token ids of a text.

    The faster encoder gives up on some texts, such as a million spaces in a row.
    """
    try:
        return byte_level_encoding(vocabulary).encode(text, allowed_special="all")
    except ValueError:
        return slow_encoding(vocabulary).encode(text, add_special_tokens=False).ids


def differencing(lengths: list[int], windows: int) -> list[list[int]]:
    """Deal items into at most ``windows`` lists of nearly equal total length.

    Every item starts as a partition whose other windows are empty.  The two
    partitions with the greatest spread are merged until one is left, the
    fullest windows of one with the emptiest of the other.
    """
    # a partition is an ascending list of (total, number, members); empty windows are left out
    heap = [(-n, i, [(n, i, i)]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    serial = len(lengths)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        if len(a) < len(b):
            a, b = b, a
        full = max(0, len(a) + len(b) - windows)
        emptiest, a = a[:full], a[full:]
        for x, y in zip(emptiest, reversed(b[:full]), strict=True):
            serial += 1
            insort(a, (x[0] + y[0], serial, (x[2], y[2])))
        for y in b[full:]:
            insort(a, y)
        serial += 1
        heapq.heappush(heap, ((a[0][0] if len(a) == windows else 0) - a[-1][0], serial, a))
    dealt = []
    for _, _, members in heap[0][2] if heap else []:
        items, open_ = [], [members]
        while open_:
            node = open_.pop()
            if isinstance(node, tuple):
                open_.extend(node)
            else:
                items.append(node)
        dealt.append(items)
    return dealt


def deal(lengths: list[int], capacity: int) -> list[list[int]]:
    """Deal items into windows that all stay within ``capacity``.

    Starts from the fewest windows that could hold them, and adds windows
    whenever one is exceeded.
    """
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        dealt = differencing(lengths, windows)
        if all(sum(lengths[i] for i in items) <= capacity for items in dealt):
            return dealt
        windows += max(1, windows // 256)


def _pack(vocabulary: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 36
        pieces: list[tuple] = []
        rest: list[tuple] = []

        def piece(doc_id, ids: bytes, start: int, end: int, sequence: int, offset: int) -> None:
            own = ids[4 * start:4 * end]
            pieces.append((doc_id, start, end - start, zlib.crc32(own), len(ids) // 4, sequence, offset,
                           own if with_ids else None))

        def settle() -> int:
            """Deal the held remainders into sequences; how many these are."""
            dealt = deal([len(ids) // 4 - start for _, ids, start in rest], capacity)
            for i, items in enumerate(dealt):
                offset = 0
                for doc_id, ids, start in (rest[x] for x in items):
                    piece(doc_id, ids, start, len(ids) // 4, sequence + i, offset)
                    offset += len(ids) // 4 - start
            rest.clear()
            return len(dealt)

        def flush() -> pa.RecordBatch:
            columns = [pa.array(x, kind) for x, kind in zip(zip(*pieces, strict=True), _PIECES_ARROW.types, strict=True)]
            pieces.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_PIECES_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array([*ids_of(text or "", vocabulary), END_OF_TEXT], "<u4").tobytes()
                start, end = 0, len(ids) // 4
                while end - start >= capacity:
                    piece(doc_id, ids, start, start + capacity, sequence, 0)
                    start, sequence = start + capacity, sequence + 1
                if start < end:
                    rest.append((doc_id, ids, start))
                if len(rest) >= REMAINDERS_PER_BLOCK:
                    sequence += settle()
            if pieces:
                yield flush()
        if rest:
            sequence += settle()
            yield flush()
    return run


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Pieces of tokenised documents, each with its place in a sequence.

    ``vocabulary`` is the path of a byte-level BPE file that every executor
    can read.  A document is the ids of its text and an end mark; null and
    empty texts are the mark alone.  Returns ``doc_id``, ``start`` and
    ``length`` within the document, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id``, the ``offset`` there, and the ``ids`` themselves as
    little-endian 32-bit integers (null without ``with_ids``).  Rows are
    packed where they lie, without a shuffle, so a repeated or null ``doc_id``
    makes no difference.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack(vocabulary, capacity, with_ids), PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    return pack_documents(documents(spark, folder), default_vocabulary(), with_ids=False).drop("ids")
