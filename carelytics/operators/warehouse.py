"""Building and maintaining the star schema: facts and dimensions.

Fact tables are stored as Parquet partitioned by ``subject_id``.  Writes go
through a ``rebalance`` on the subject, so each subject lands in few files
while adaptive execution still splits a subject that holds many rows over
several tasks.  A reload
of some subjects is then a dynamic partition overwrite: only the batch's
subject folders are replaced, every other subject is untouched and a rerun
writes the same files again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelytics.operators.rolling import dense_positions
from carelytics.schemas import FACT_CHANNELS, FACT_COLUMNS

DEFAULT_START = datetime(2023, 1, 1)


def assign_timestamps(df: DataFrame, by: Sequence[str] = ("subject_id",),
                      order: Sequence[str] = ("line_no",), start: datetime = DEFAULT_START,
                      step_seconds: float = 60.0, out: str = "timestamp") -> DataFrame:
    """Row i of each series (0-based, in order) gets ``start + i * step`` without a zone.

    Positions come from a distributed numbering, so a long series is never
    numbered by a single task.
    """
    step_us = int(round(step_seconds * 1_000_000))
    positioned = dense_positions(df, list(by), list(order), pos_col="_i")
    base = F.lit(start).cast("timestamp_ntz")
    return (positioned.withColumn(out, F.timestamp_add("MICROSECOND", F.col("_i") * step_us, base))
            .drop("_i"))


def category_hash(seed: int, keys: Sequence[str], buckets: int = 12) -> Column:
    """Repeatable pseudo-random id in 1..buckets from the MD5 of '<seed>|<k1>|<k2>...'.

    The first 16 hex digits of the digest are read as an unsigned 64-bit
    integer; the id is 1 + that number modulo ``buckets``.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys])
    h = F.conv(F.substring(F.md5(text), 1, 16), 16, 10).cast("decimal(20,0)")
    return (F.pmod(h, F.lit(buckets).cast("decimal(20,0)")) + 1).cast("bigint")


def assign_category(df: DataFrame, seed: int = 42,
                    keys: Sequence[str] = ("subject_id", "line_no")) -> DataFrame:
    return df.withColumn("activity_id", category_hash(seed, keys))


def facts_from_clean(clean: DataFrame, start: datetime = DEFAULT_START,
                     step_seconds: float = 60.0, row_index: str | None = None) -> DataFrame:
    """Fact rows from cleaned recordings: stamped per subject, label as activity id.

    ``row_index`` names a column that already holds each row's 0-based
    index in its subject's line order; without it the rows are numbered.
    """
    if row_index:
        step_us = int(round(step_seconds * 1_000_000))
        base = F.lit(start).cast("timestamp_ntz")
        stamped = clean.withColumn(
            "timestamp", F.timestamp_add("MICROSECOND", F.col(row_index) * step_us, base))
    else:
        stamped = assign_timestamps(clean, start=start, step_seconds=step_seconds)
    return stamped.select(
        "timestamp", F.col("activity_label").cast("bigint").alias("activity_id"),
        *[F.col(c).cast("double").alias(c) for c in FACT_CHANNELS], "subject_id")


def write_facts(facts: DataFrame, path: str, mode: str = "append") -> int:
    """Write fact rows partitioned by subject and return how many were written.

    The count is observed while writing, so the data is read once.
    """
    from pyspark.sql import Observation

    seen = Observation("fact_rows")
    (facts.select(*FACT_COLUMNS).observe(seen, F.count(F.lit(1)).alias("rows"))
     .hint("rebalance", "subject_id")
     .write.mode(mode).partitionBy("subject_id").parquet(path))
    return int(seen.get["rows"])


def replace_subjects(batch: DataFrame, path: str) -> None:
    """Overwrite only the partitions of the subjects present in ``batch``."""
    (batch.select(*FACT_COLUMNS).hint("rebalance", "subject_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("subject_id").parquet(path))


def dedupe_facts(facts: DataFrame) -> DataFrame:
    """One row per (subject_id, timestamp); repeats are identical copies."""
    return facts.dropDuplicates(["subject_id", "timestamp"]).select(*FACT_COLUMNS)


def preview(facts: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` readings in subject and time order (a top-k, not a full sort)."""
    return facts.orderBy("subject_id", "timestamp").limit(n)


class DuplicateKeyError(ValueError):
    """A dimension's first column repeats a value."""


def load_dimension(df: DataFrame, path: str, name: str) -> tuple[int, int]:
    """Replace a dimension table after checking its key; returns (rows, distinct ids)."""
    key = df.columns[0]
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(F.col(key)).alias("ids"),
                   F.count_if(F.col(key).isNull()).alias("null_ids")).first()
    rows, ids = int(stats["rows"]), int(stats["ids"])
    if rows != ids + int(stats["null_ids"]) or int(stats["null_ids"]) > 1:
        raise DuplicateKeyError(f"{name}: column {key} repeats a value")
    df.write.mode("overwrite").parquet(path)
    return rows, ids
