"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what the next one works on;
``run`` writes every result as Parquet and reads it again, so a lost executor
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelytics.llm.exact_copies import DigestIndex, keep_first_copies
from carelytics.llm.packing import default_vocabulary, pack_documents
from carelytics.llm.quality_rules import keep_good_documents
from carelytics.llm.similar_documents import keep_one_of_each
from carelytics.llm.storage import bound_batches, documents, shared_folder
from carelytics.llm.surrogates import replace_personal_data, surrogate_key


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_first_copies(docs, DigestIndex(spark, shared_folder(spark, "digest-index")), "pipeline")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    bound_batches(spark)
    return keep_one_of_each(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return replace_personal_data(docs, surrogate_key(spark))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality rules", drop_poor),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, out = documents(spark, sf_dir), shared_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
