"""Encode texts as SentencePiece pieces, and decode them again.

The segmentation with the greatest sum of log scores is found by the Viterbi
algorithm over a double-array trie of all pieces.  A character that no piece
covers falls back to one piece per byte.  No piece holds a white-space marker
after another character, so each word is segmented apart, with all spaces before
it; all new words of a batch take each step of the search together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.storage import bound_batches, documents

MARKER = "▁"
WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
BYTE_PENALTY = -20.0
KNOWN_WORDS = 300_000


class DoubleArrayTrie:
    """Pieces by their characters: from state s, character c leads to base[s] + c."""

    def __init__(self, pieces: dict[str, int]) -> None:
        letters = sorted({c for p in pieces for c in p})
        self.code = np.zeros(0x110000, np.int32)
        self.code[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        tree: dict = {}
        for piece, number in pieces.items():
            node = tree
            for c in piece:
                node = node.setdefault(int(self.code[ord(c)]), {})
            node[0] = number
        size = 4 * sum(map(len, pieces)) + 2 * len(letters) + 2
        self.base, self.check, self.piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        self.check[0] = 0
        single = several = 1  # where to look for room for nodes with one child, and with more
        queue = [(0, tree)]
        for state, node in queue:
            self.piece[state] = node.pop(0, -1)
            if not node:
                continue
            codes = np.fromiter(node, np.int32)
            if len(codes) == 1:
                single = max(single, int(codes[0]) + 1)
                while self.check[single] >= 0:
                    single += 1
                base = single - int(codes[0])
            else:
                base = several
                while (self.check[base + codes] >= 0).any():
                    base += 1
                several = base
            self.base[state] = base
            self.check[base + codes] = state
            queue.extend((base + c, child) for c, child in node.items())

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The next state of each search, or -1."""
        following = self.base[states] + codes
        return np.where((codes > 0) & (self.base[states] > 0) & (self.check[following] == states), following, -1)


class UnigramEncoder:
    """Pieces and scores of a SentencePiece model file.

    A file trained by merges stores ranks instead of log probabilities; these
    are read as the frequencies of a Zipf distribution.
    """

    def __init__(self, model: str) -> None:
        stored = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(stored.get_piece_size())
        self.text = [stored.id_to_piece(i).encode() for i in ids]
        self.byte_id = np.zeros(256, np.int64)
        for i in ids:
            if stored.is_byte(i):
                value = int(stored.id_to_piece(i)[3:5], 16)
                self.byte_id[value], self.text[i] = i, bytes([value])
        plain = {stored.id_to_piece(i): i for i in ids
                 if not (stored.is_byte(i) or stored.is_control(i) or stored.is_unknown(i) or stored.is_unused(i))
                 and MARKER not in stored.id_to_piece(i).lstrip(MARKER)}
        scores = np.array([stored.get_score(i) for i in ids])
        self.scores = -np.log(3 - np.maximum(scores, -len(scores))) if scores.min() < -1000 else scores
        self.longest = max(map(len, plain))
        self.trie = DoubleArrayTrie(plain)
        self.known: dict[str, bytes] = {}

    def segment(self, words: list[str]) -> list[np.ndarray]:
        """Best pieces of each word; the words advance together."""
        width = max(map(len, words))
        codes = np.zeros((len(words), width), np.int32)
        for i, word in enumerate(words):
            codes[i, :len(word)] = self.trie.code[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
        sizes = np.array([len(w) for w in words])
        best = np.full((len(words), width + 1), -np.inf)
        best[:, 0] = 0
        came = np.zeros((len(words), width + 1), np.int32)
        piece = np.full((len(words), width + 1), -1, np.int32)
        for at in range(width):
            rows = np.flatnonzero(sizes > at)
            fallback = best[rows, at] + BYTE_PENALTY
            better = fallback > best[rows, at + 1]
            best[rows[better], at + 1], came[rows[better], at + 1], piece[rows[better], at + 1] = fallback[better], at, -1
            states = np.zeros(len(rows), np.int32)
            for end in range(at, min(width, at + self.longest)):
                states = self.trie.step(states, codes[rows, end])
                rows, states = rows[states >= 0], states[states >= 0]
                if not len(rows):
                    break
                found = self.trie.piece[states]
                total = np.where(found >= 0, best[rows, at] + self.scores[found], -np.inf)
                better = total > best[rows, end + 1]
                best[rows[better], end + 1], came[rows[better], end + 1] = total[better], at
                piece[rows[better], end + 1] = found[better]
        # back from the ends of all words together; -2 stands before a word's first piece
        every, at, steps = np.arange(len(words)), sizes, []
        while at.any():
            steps.append(np.where(at > 0, piece[every, at], -2))
            at = came[every, at]
        found = np.stack(steps[::-1], axis=1)
        ends = np.cumsum((found > -2).sum(axis=1))
        ids = found[found > -2]
        out = [ids[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        for i in np.flatnonzero((found == -1).any(axis=1)).tolist():
            out[i] = self._with_bytes(words[i], came[i], piece[i])
        return out

    def _with_bytes(self, word: str, came: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Pieces of a word with characters that no piece covers."""
        ids, at = [], len(word)
        while at:
            start = came[at]
            ids.append([piece[at]] if piece[at] >= 0 else self.byte_id[list(word[start:at].encode())])
            at = start
        return np.concatenate(ids[::-1]).astype(np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        split = [WORD.findall(MARKER + t.replace(" ", MARKER)) if t else [] for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = sorted({w for words in split for w in words} - self.known.keys(), key=len)
        while new:  # words of like length together, in a bounded table
            few = max(1, min(len(new), (1 << 21) // len(new[min(len(new), 1 << 14) - 1])))
            some, new = new[:min(few, 1 << 14)], new[min(few, 1 << 14):]
            self.known.update(zip(some, [ids.tobytes() for ids in self.segment(some)], strict=True))
        return [np.frombuffer(b"".join([self.known[w] for w in words]), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some pieces: markers become spaces, the first one goes."""
        return b"".join([self.text[i] for i in ids.tolist()]).decode(errors="replace").replace(MARKER, " ")[1:]


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Piece ids of every text, and whether decoding gives it back.

    ``model`` is the path of a SentencePiece file; its pieces are broadcast.  Returns all other columns of ``docs``, ``ids`` and ``restored``.  A
    null text has null ids.  Decoding restores every text but those that hold
    the marker character itself.
    """
    bound_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c != "text"]

    shared = docs.sparkSession.sparkContext.broadcast(UnigramEncoder(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ids = encoder.encode([t or "" for t in texts])
            restored = [encoder.decode(i) == (t or "") for t, i in zip(texts, ids, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept],
                 pa.array([None if t is None else i for t, i in zip(texts, ids, strict=True)], pa.list_(pa.int32())),
                 pa.array(restored, pa.bool_())], [*kept, "ids", "restored"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields if f.name != "text")
    return docs.mapInArrow(run, f"{fields}ids array<int>, restored boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every document by the model piece_bpe_32k.model in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = encode_pieces(documents(spark, folder).select("doc_id", "text"), model)
    return pieces.select("doc_id", F.size("ids").alias("n_pieces"), "restored", "ids")
