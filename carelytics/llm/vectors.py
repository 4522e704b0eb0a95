"""Whole-number vectors for exact products and distances inside tasks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def most_components(rows: DataFrame, vector: str) -> int:
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def whole_numbers(column: pa.Array, dims: int, scale: int) -> np.ndarray:
    """Usable vectors as rows of ``floor(scale * x)``.

    A vector with fewer than ``dims`` components ends in zeros.  Components are
    held within a limit (two million for 512 of them) so that products and
    squared distances stay exact in 64-bit floating point.
    """
    limit = 2.0 ** ((51 - math.ceil(math.log2(max(dims, 1)))) // 2)
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    numbers = np.zeros((len(column), dims))
    numbers[np.repeat(np.arange(len(column)), lengths), at] = np.clip(np.floor(flat * scale), -limit, limit)
    return numbers


def in_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, ``rows`` at a time."""
    held, n = [], 0
    for batch in batches:
        while len(batch):
            part = batch.slice(0, rows - n)
            held.append(part)
            batch, n = batch.slice(len(part)), n + len(part)
            if n == rows:
                yield pa.concat_batches(held)
                held, n = [], 0
    if held:
        yield pa.concat_batches(held)
