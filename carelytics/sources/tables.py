"""Readers for the warehouse tables a job works on.

Every table lives as ``<folder>/<name>.parquet`` (a file or a folder of
part files).  Reading goes through ``spark.read.parquet`` so that filters
and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.schemas import FACT_COLUMNS
from carelytics.session import pin_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    pin_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def distinct_facts(facts: DataFrame) -> DataFrame:
    """One row per (subject_id, timestamp).

    Repeated fact rows are exact copies of one reading, so keeping any one
    of them is exact.  ``dropDuplicates`` on the key does a map-side partial
    aggregation before the shuffle, so a hot subject is pre-reduced locally.
    """
    return facts.dropDuplicates(["subject_id", "timestamp"])


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table with repeated readings counted once."""
    return distinct_facts(read_table(spark, folder, "activity_facts").select(*FACT_COLUMNS))


def read_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed recording lines, one row per (file_name, line_no)."""
    raw = read_table(spark, folder, "raw_recordings")
    return raw.dropDuplicates(["file_name", "line_no"])


def read_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "activity_anomalies")


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "smart_home_messages")


def with_subject(df: DataFrame, name_col: str = "file_name") -> DataFrame:
    from carelytics.functions.paths import subject_from_name
    return df.withColumn("subject_id", subject_from_name(F.col(name_col)))
