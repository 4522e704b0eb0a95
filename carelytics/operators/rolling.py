"""Row-frame rolling statistics per series, safe for very long series.

A plain ``Window.partitionBy(subject).orderBy(t).rowsBetween(-p, f)`` puts
every row of a subject into one task.  When one subject holds a large share
of all rows that task becomes the whole job.  ``rolling`` therefore works on
fixed-size blocks of each series instead:

1. ``dense_positions`` numbers the rows of each series 0, 1, 2, ... in
   order without a per-series window: rows are numbered within small
   chunks of the order key and shifted by the sizes of the series'
   earlier chunks (a table with one row per chunk).
2. Each row is copied to the neighbouring blocks whose frames reach it
   (at most ``preceding + following`` extra rows per block).
3. The window runs per (series, block), so no task holds more than
   ``block_rows + preceding + following`` rows, and only the rows a block
   owns are kept.

The result is exactly the plain window's result, for any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelytics.session import compute_once

DEFAULT_BLOCK_ROWS = 8192
CHUNKS_PER_SPAN = 4096

_AGGS = {
    "mean": F.avg,
    "std": F.stddev_samp,
    "max": F.max,
    "min": F.min,
    "count": F.count,
    "sum": F.sum,
}


def _chunk_of(df: DataFrame, column: str, chunk_rows: int) -> Column:
    """A coarse, order-preserving key of ``column`` whose groups stay small.

    Integer orders (line numbers) are cut every ``chunk_rows`` values and
    timestamps every minute (a few thousand readings at 50 Hz); other
    types fall back to one chunk per series.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.floor(F.col(column) / chunk_rows)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.floor(F.unix_micros(F.col(column).cast("timestamp")) / 60_000_000)
    return F.lit(0)


def dense_positions(df: DataFrame, by: Sequence[str], order: Sequence[str],
                    pos_col: str = "_pos", chunk_rows: int = 4096) -> DataFrame:
    """Add ``pos_col``: 0-based row number of each row within its series.

    ``order`` must make rows unique within a series.  Rows are numbered
    within small chunks of the order key, and each chunk is shifted by the
    number of rows in the series' earlier chunks.  These are added up within
    spans of chunks first, then over the spans, since a series with few rows
    a chunk has many chunks.  Every step is a deterministic function of the data, so a
    recomputed task gives the same numbers, and no task holds a whole
    series.

    The sizes are counted once, in a pass that reads the key columns alone, and
    stored; the rows themselves are read in one further pass.
    """
    chunk_keys = [*order[:-1], "_chunk"]
    chunked = df.withColumn("_chunk", _chunk_of(df, order[-1], chunk_rows))
    within = Window.partitionBy(*by, *chunk_keys).orderBy(*order)
    numbered = chunked.withColumn("_rank", F.row_number().over(within) - 1)
    sizes = compute_once(chunked.groupBy(*by, *chunk_keys).agg(F.count(F.lit(1)).alias("_n")))
    span_keys = [*order[:-1], "_span"]
    spanned = sizes.withColumn("_span", F.floor(F.col("_chunk") / CHUNKS_PER_SPAN))

    def rows_before(series: list[str], keys: list[str]) -> Column:
        earlier = Window.partitionBy(*series).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(earlier), F.lit(0))

    spans = spanned.groupBy(*by, *span_keys).agg(F.sum("_n").alias("_n"))
    spans = spans.withColumn("_start", rows_before([*by], span_keys)).drop("_n")
    offsets = (spanned.withColumn("_offset", rows_before([*by, *span_keys], ["_chunk"]))
               .join(spans, [*by, *span_keys])
               .withColumn("_offset", F.col("_offset") + F.col("_start")).drop("_n", "_span", "_start"))
    return (numbered.join(offsets, [*by, *chunk_keys], "inner")
            .withColumn(pos_col, F.col("_rank") + F.col("_offset"))
            .drop("_chunk", "_rank", "_offset"))


def rolling(df: DataFrame, by: Sequence[str], order: Sequence[str],
            stats: Sequence[tuple[str, str, str]], preceding: int, following: int = 0,
            frame_count: str | None = None, block_rows: int | None = DEFAULT_BLOCK_ROWS,
            value_counts: Sequence[tuple[str, str]] = (),
            keep_position: str | None = None) -> DataFrame:
    """Add rolling statistics over the frame ``rowsBetween(-preceding, following)``.

    ``stats`` holds ``(output, aggregate, input)`` with aggregate one of
    mean, std (sample), max, min, count, sum; nulls are ignored as in SQL.
    ``frame_count`` names an optional column with the number of rows in
    the frame; ``value_counts`` adds ``(output, input)`` non-null counts.
    ``keep_position`` keeps each row's 0-based position in its series
    under that name.  With ``block_rows=None`` a plain per-series window is
    used.
    """
    def frame_aggs(window) -> list[Column]:
        cols = [_AGGS[agg](F.col(src)).over(window).alias(out) for out, agg, src in stats]
        cols += [F.count(F.col(src)).over(window).alias(out) for out, src in value_counts]
        if frame_count:
            cols.append(F.count(F.lit(1)).over(window).alias(frame_count))
        return cols

    if block_rows is None:
        w = Window.partitionBy(*by).orderBy(*order).rowsBetween(-preceding, following)
        out = df.select("*", *frame_aggs(w))
        if keep_position:
            rank = Window.partitionBy(*by).orderBy(*order)
            out = out.withColumn(keep_position, (F.row_number().over(rank) - 1).cast("bigint"))
        return out

    if block_rows <= preceding + following:
        raise ValueError("block_rows must exceed the frame width")
    size = F.lit(block_rows).cast("bigint")
    positioned = dense_positions(df, by, order)
    own = F.floor(F.col("_pos") / size)
    # Blocks whose frames reach this row: its own and possibly one on each side.
    reach = F.filter(
        F.array(own - 1, own, own + 1),
        lambda b: (b == own) | (
            (b >= 0)
            & (b * size - preceding <= F.col("_pos"))
            & (F.col("_pos") <= (b + 1) * size - 1 + following)))
    copied = positioned.withColumn("_block", F.explode(reach))
    w = Window.partitionBy(*by, "_block").orderBy("_pos").rowsBetween(-preceding, following)
    out = copied.select("*", *frame_aggs(w))
    out = out.where(F.floor(F.col("_pos") / size) == F.col("_block")).drop("_block")
    return out.withColumnRenamed("_pos", keep_position) if keep_position else out.drop("_pos")
