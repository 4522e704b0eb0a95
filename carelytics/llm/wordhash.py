"""Hashes of words and of runs of words, computed for many texts at once.

Words are maximal runs of bytes other than space and \\x09-\\x0D; in UTF-8
these never occur inside another character.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
STEP = 0x9E3779B97F4A7C15
_INVERSE = pow(STEP, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(STEP))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_GAP = np.zeros(256, bool)
_GAP[[32, 9, 10, 11, 12, 13]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), kept for the next slice."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= 8 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into slices of about two megabytes.

    Yields (first row, row after the last, bytes, offsets of the rows in the
    bytes).  A null text has no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word.

    The second array has one entry more than there are texts.  ``lower``
    reads A-Z as a-z.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    gap = _GAP[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    starts = np.flatnonzero(before & ~gap)
    ends = np.flatnonzero(after & ~gap) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * _power(STEP, n), out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _power(_INVERSE, n)[starts])
    return words, np.searchsorted(starts, offsets)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0]+1, ... (counts[0] numbers), then the next range."""
    total = int(counts.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) if total else 0
    return np.arange(total, dtype=np.int64) + shift


def hash_runs(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words of one text.

    Returns the hashes, the index of each run's first word, and the number of
    runs of each text.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    at = ranges(first[:-1], counts)
    if not len(at):
        return np.zeros(0, np.uint64), at, counts
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total *= np.uint64(STEP)
        total += words[i:len(words) - size + 1 + i]
    return mix(total[at]), at, counts


def pack(values: np.ndarray, ordered: bool = False) -> bytes:
    """Compress integers; ``ordered`` stores differences of ascending ones."""
    if ordered and len(values):
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(blob: bytes, n: int, dtype: type, ordered: bool = False) -> np.ndarray:
    """The ``n`` integers that ``pack`` stored."""
    width = np.dtype(dtype).itemsize
    raw = pa.decompress(blob, decompressed_size=n * width, codec="zstd", asbytes=True)
    values = np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, n).T).view(dtype).reshape(n)
    return np.cumsum(values, dtype=dtype) if ordered else values
