"""Taking in files from elsewhere, and handing tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.functions.messages import decode_raw
from carelytics.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from carelytics.functions.times import parse_instant, parse_local_time
from carelytics.operators.warehouse import DEFAULT_START
from carelytics.plans.warehouse import append_facts, fact_table, new_batch
from carelytics.schemas import ANOMALY_TABLE, DIMENSIONS, FACT_CHANNELS, FACT_COLUMNS, FACT_TABLE, LABEL
from carelytics.session import source_output
from carelytics.sources.exchange import field, processed_recordings, read_back, write_table
from carelytics.sources.tables import read_messages, read_table

EXPORTED = [FACT_TABLE, ANOMALY_TABLE, *DIMENSIONS]


def facts_from_files(lines: DataFrame) -> DataFrame:
    """Fact columns of every line of processed recordings, with its ``path``, ``line_no`` and ``line``.

    Files without a 'timestamp' column get one minute a line from the start of
    2023.  ``rejected`` marks lines without a readable label or time.
    """
    number = lambda text: (F.when(text == "NaN", float("nan")).when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))
    by_line = F.timestamp_add("MINUTE", F.col("line_no") - 1, F.lit(DEFAULT_START).cast("timestamp_ntz"))
    label = field(LABEL)
    rows = processed_recordings(lines).select(
        "path", "line_no", "line",
        F.when(F.array_contains("names", F.lit("timestamp")), parse_local_time(field("timestamp"))).otherwise(by_line).alias("timestamp"),
        F.when(label.rlike(INTEGER_PATTERN), label.try_cast("bigint")).alias("activity_id"),
        *[number(field(c)).alias(c) for c in FACT_CHANNELS], "subject_id")
    return rows.withColumn("rejected", F.col("timestamp").isNull() | F.col("activity_id").isNull())


def load_processed_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the processed recordings in ``processed_lines`` to the fact table; returns the rows appended.

    Columns are found by each file's own header.  Lines without a readable label
    or time go to ``<target>_rejects`` with their path and number.
    """
    target = fact_table(spark, folder, target)
    parsed = new_batch(facts_from_files(read_table(spark, folder, "processed_lines")), target)
    parsed.where("rejected").select("path", "line_no", "line").write.mode("append").parquet(f"{target}_rejects")
    return append_facts(parsed.where("not rejected").select(*FACT_COLUMNS), target)


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every timestamp text of home messages and processed recordings, how often it is used, and the time it means."""
    raw = read_messages(spark, folder).select(decode_raw(F.col("value")).alias("raw"))
    texts = (raw.where("raw.reason IS NULL").select(F.col("raw.timestamp_text").alias("text"))
             .union(processed_recordings(read_table(spark, folder, "processed_lines")).select(field("timestamp"))))
    return (texts.where("text IS NOT NULL").groupBy("text").agg(F.count("*").alias("uses"))
            .withColumn("parsed", parse_instant(F.col("text"))))


class ExportError(ValueError):
    """What was read back from an export differs from the stored table."""


def _fingerprint(df: DataFrame) -> tuple:
    """Number of rows and sums over their hashes: equal for equal rows in any order."""
    rows = df.select(F.xxhash64(F.struct(*[F.struct(c, F.col(c).isNull()) for c in df.columns])).alias("h"))
    return tuple(rows.agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)")), F.bit_xor("h")).first())


def export_table(df: DataFrame, path: str, kind: str = "csv") -> DataFrame:
    """Write a table over its earlier export and read it back; fails if anything changed."""
    write_table(df, path, kind)
    back = read_back(df.sparkSession, path, df.schema, kind)
    if _fingerprint(back) != _fingerprint(df):
        raise ExportError(f"{path} differs from the stored table")
    return back


def export_warehouse(spark: SparkSession, folder: str, kind: str = "csv") -> DataFrame:
    """Export facts, detector output and dimensions as files of ``kind`` ('csv' or 'parquet').

    Returns for each table and column what the files read back hold: rows, nulls
    and distinct values.
    """
    out = source_output(spark, f"export-{kind}", folder)
    report = None
    for name in EXPORTED:
        back = export_table(read_table(spark, folder, name), f"{out}/{name}", kind)
        figures = back.agg(F.count("*").alias("rows"), *[F.count(c).alias(f"{c}_present") for c in back.columns],
                           *[F.count_distinct(c).alias(f"{c}_distinct") for c in back.columns])
        rows = figures.select(F.inline(F.array(*[F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows").alias("row_count"),
            (F.col("rows") - F.col(f"{c}_present")).alias("null_count"), F.col(f"{c}_distinct").alias("distinct_count"))
            for c in back.columns])))
        report = rows if report is None else report.union(rows)
    return report


# --- Reference SQL -----------------------------------------------------------

def _export_sql() -> str:
    from carelytics.schemas import FACT_COLUMNS
    columns = {
        FACT_TABLE: FACT_COLUMNS, ANOMALY_TABLE: ["subject_id", "timestamp", "is_anomaly", "anomaly_score"],
        "subject_dim": ["subject_id", "age", "gender", "height", "weight", "medical_history"],
        "activity_dim": ["activity_type_id", "activity_label", "activity_name", "duration_minutes"],
        "sensor_dim": ["sensor_id", "sensor_location", "sensor_type", "units"],
        "anomaly_dim": ["anomaly_id", "anomaly_name", "anomaly_description", "severity"]}
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {t}"
        for t, names in columns.items() for c in names)


EXPORT_WAREHOUSE_SQL = _export_sql()
