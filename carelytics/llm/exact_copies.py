"""Drop documents whose text is already known, by a persistent digest index.

The index is a Parquet table bucketed and sorted by digest.  A batch is first
reduced to one row per digest, which also takes in large groups of copies
before any shuffle.  What the index holds already is dropped by a sort-merge
anti-join that reads the index in its stored order, and the rest is appended.

Two texts are equal when they are identical after deleting every space and
\\x09-\\x0D.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.llm.storage import documents, shared_folder
from carelytics.session import compute_once

BUCKETS = 64
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_digest(text: str) -> Column:
    """SHA-256 of the text without white space; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


class DigestIndex:
    """Digests seen so far, each with the document that stays for it.

    ``path`` is a folder on shared storage.  An index made earlier is opened
    again with the same number of ``buckets``.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS) -> None:
        self.spark = spark
        self.buckets = buckets
        self.name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.name} (digest STRING, keep_id BIGINT, batch STRING)
                      USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
                      LOCATION '{path}'""")

    def table(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append_new(self, batch: DataFrame, name: str) -> None:
        """Add the digests of a batch (``digest``, ``keep_id``) not held yet.

        ``batch`` has one row per digest.  Running a batch again adds nothing.
        """
        fresh = batch.join(self.table().select("digest").hint("merge"), "digest", "left_anti")
        # dealt out by bucket, so that a batch adds one file to each, whatever the number of partitions
        (fresh.select("digest", "keep_id", F.lit(name).alias("batch"))
         .repartition(self.buckets, F.pmod(F.hash("digest"), F.lit(self.buckets))).write.insertInto(self.name))


def mark_copies(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """Add a batch to the index and say of every document whether it stays.

    Of equal texts the one with the most characters stays, then the smallest
    ``doc_id``; a text that an earlier batch brought stays there.  Returns, for
    each row of ``docs``, ``doc_id``, ``keep_id``, ``group_size`` (equal texts
    in this batch), ``kept`` and ``text_sha256``.  Null and empty texts are
    equal to each other.  Of rows that repeat a ``doc_id`` and its text, one
    is kept.  A null ``doc_id`` stays only if all its copies have none.  Other
    columns are ignored.
    """
    rows = compute_once(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_digest("text").alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), F.monotonically_increasing_id().alias("row")))
    # the greatest of these is the longest text, then the smallest id, then the first row
    rank = F.struct("n_chars", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row"))
    groups = compute_once(rows.groupBy("digest").agg(F.max(rank).alias("best"), F.count("*").alias("group_size")))
    index.append_new(groups.select("digest", (-F.col("best.id")).alias("keep_id")), batch)
    # read by path, so that a large group of copies can be split between tasks
    held = index.table().select("digest", "keep_id", (F.col("batch") == batch).alias("is_new"))
    known = groups.join(held, "digest").select("digest", "keep_id", "is_new", "group_size", (-F.col("best.row")).alias("best_row"))
    return rows.join(known, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("is_new") & (F.col("row") == F.col("best_row"))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def keep_first_copies(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The documents of a batch whose text the index did not hold yet.

    Chooses among equal texts as ``mark_copies`` does, and returns whole rows,
    one per text.
    """
    columns = docs.columns
    whole = docs.select(F.struct(*columns).alias("doc"), text_digest("text").alias("digest"),
                        F.struct(F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
                                 (-F.col("doc_id").cast("long")).alias("id")).alias("rank"))
    index.append_new(whole.groupBy("digest").agg(F.max("rank").alias("best"))
                     .select("digest", (-F.col("best.id")).alias("keep_id")), batch)
    chosen = whole.groupBy("digest").agg(F.max_by("doc", "rank").alias("doc"))
    added = index.table().where(F.col("batch") == batch).select("digest")
    return chosen.join(added, "digest", "left_semi").select("doc.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Mark the copies among all documents, starting from an empty index."""
    index = DigestIndex(spark, shared_folder(spark, "digest-index"))
    return mark_copies(documents(spark, folder), index, "documents")
