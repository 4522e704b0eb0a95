"""Loading the star schema: facts from cleaned recordings, reloads, dimensions."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.operators import warehouse
from carelytics.plans.recordings import cleaned
from carelytics.schemas import DIMENSIONS, FACT_CHANNELS, FACT_COLUMNS, FACT_SCHEMA, FACT_TABLE
from carelytics.session import path_exists, table_path
from carelytics.sources.tables import read_table


def new_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows built from the second cleaning variant, one minute apart per subject."""
    return warehouse.facts_from_clean(cleaned(spark, folder, row_index="_index"),
                                      row_index="_index")


def stored_facts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACT_SCHEMA).parquet(path)


def fact_table(spark: SparkSession, folder: str, target: str | None = None) -> str:
    """Path of the stored fact table that loads, reloads and clean-ups share.

    ``target`` names it; it starts as a copy of the folder's ``activity_facts``
    unless it is complete already.  Without a name, a job works on a new copy, so
    that its result depends on the folder alone.
    """
    target = target or table_path(spark, f"{FACT_TABLE}-{uuid.uuid4().hex}")
    if not path_exists(spark, f"{target}/_SUCCESS"):
        warehouse.write_facts(read_table(spark, folder, FACT_TABLE), target, mode="overwrite")
    return target


def new_batch(rows: DataFrame, target: str) -> DataFrame:
    """Work out the rows for a fact table once, and keep them beside it.

    Writing to the table then never reads from it, and a stop in between loses nothing.
    """
    path = f"{target}_batches/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_facts(batch: DataFrame, target: str) -> DataFrame:
    """Append a batch to a fact table in one write; returns the batch.

    The number of rows is counted during the write and noted in ``<target>_loads``.
    """
    spark = batch.sparkSession
    written = warehouse.write_facts(batch, target)
    spark.createDataFrame([(written,)], "rows_appended bigint").withColumn("loaded_at", F.current_timestamp()) \
        .write.mode("append").parquet(f"{target}_loads")
    return batch


def load_activity_facts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append all subjects' new fact rows to the fact table in one write; returns exactly the rows appended."""
    target = fact_table(spark, folder, target)
    return append_facts(new_batch(new_fact_rows(spark, folder), target), target)


def reload_subject_facts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the new rows' subjects in the fact table, leaving other subjects as stored.

    The table is partitioned by subject, so only their folders are written
    over; running it again writes the same rows.
    """
    target = fact_table(spark, folder, target)
    warehouse.replace_subjects(new_batch(new_fact_rows(spark, folder), target), target)
    return stored_facts(spark, target)


def dedupe_activity_facts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write one row per (subject_id, timestamp) over the fact table."""
    target = fact_table(spark, folder, target)
    warehouse.write_facts(new_batch(warehouse.dedupe_facts(stored_facts(spark, target)), target), target, mode="overwrite")
    return stored_facts(spark, target)


def load_dimensions(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Replace the four dimension tables and report their sizes.

    A dimension whose first column repeats a value is not loaded
    (``DuplicateKeyError``).
    """
    root = target or table_path(spark, "dimensions")
    report = []
    for name in DIMENSIONS:
        rows, ids = warehouse.load_dimension(read_table(spark, folder, name), f"{root}/{name}", name)
        report.append((name, rows, ids))
    return spark.createDataFrame(report, "table_name string, row_count bigint, distinct_ids bigint")


# --- Reference SQL -----------------------------------------------------------

_FACTS = "(SELECT DISTINCT ON (subject_id, timestamp) * FROM activity_facts)"

DEDUPE_ACTIVITY_FACTS_SQL = f"SELECT {', '.join(FACT_COLUMNS)} FROM {_FACTS} f"

LOAD_DIMENSIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, count(DISTINCT {k}) AS distinct_ids "
    f"FROM {n}" for n, k in (("subject_dim", "subject_id"), ("activity_dim", "activity_type_id"),
                             ("sensor_dim", "sensor_id"), ("anomaly_dim", "anomaly_id")))


def _load_sql() -> str:
    from carelytics.plans.recordings import CLEAN_RECORDINGS_SQL, ZSCORE_POPULATION_SQL
    chans = ", ".join(f"z.{c}" for c in FACT_CHANNELS)
    return f"""
WITH c AS ({CLEAN_RECORDINGS_SQL}), z AS ({ZSCORE_POPULATION_SQL})
SELECT TIMESTAMP '2023-01-01 00:00:00'
         + (row_number() OVER (PARTITION BY c.subject_id ORDER BY c.line_no) - 1) * INTERVAL 1 MINUTE
         AS timestamp,
       CAST(c.activity_label AS BIGINT) AS activity_id, {chans}, c.subject_id
FROM c JOIN z ON c.subject_id = z.subject_id AND c.line_no = z.line_no
"""


LOAD_ACTIVITY_FACTS_SQL = _load_sql()

RELOAD_SUBJECT_FACTS_SQL = f"""
WITH b AS ({LOAD_ACTIVITY_FACTS_SQL})
SELECT {', '.join(FACT_COLUMNS)} FROM activity_facts
WHERE subject_id NOT IN (SELECT DISTINCT subject_id FROM b)
UNION ALL
SELECT * FROM b
"""
