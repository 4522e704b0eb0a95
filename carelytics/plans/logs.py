"""Jobs over landed log files (the ``log_lines`` table: path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.functions.paths import processed_name, subject_from_name
from carelytics.operators import cleaning
from carelytics.operators.rolling import rolling
from carelytics.schemas import CHANNELS, LABEL, ROLLING_STATS
from carelytics.session import source_output
from carelytics.sources import logs
from carelytics.sources.tables import read_table

PREPROCESS_COLUMNS = ["path", "line_no", "subject_id", LABEL, "chest_acc_x", "ecg_1",
                      "arm_mag_z", *ROLLING_STATS]


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def scan_delimited_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines split on single spaces with the fixed 24-column schema."""
    return logs.parse_single_space(logs.select_logs(landed_lines(spark, folder)))


def scan_whitespace_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines split on runs of white space."""
    return logs.parse_whitespace(logs.select_logs(landed_lines(spark, folder)))


def rejected_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per log file that the single-space reader leaves with a null field."""
    return logs.rejected_rows(scan_delimited_log(spark, folder))


def scan_by_suffix(spark: SparkSession, folder: str) -> DataFrame:
    return logs.file_summary(landed_lines(spark, folder))


def subject_from_path(spark: SparkSession, folder: str) -> DataFrame:
    paths = landed_lines(spark, folder).select("path").distinct()
    return paths.select("path", subject_from_name(F.col("path")).alias("subject_id"))


def output_name(spark: SparkSession, folder: str) -> DataFrame:
    paths = logs.select_logs(landed_lines(spark, folder)).select("path").distinct()
    return paths.select("path", processed_name(F.col("path")).alias("processed_path"))


def preprocessed(spark: SparkSession, folder: str) -> DataFrame:
    """First cleaning variant per landed file: sample z-score and centred statistics."""
    parsed = scan_delimited_log(spark, folder).withColumn(
        "subject_id", subject_from_name(F.col("path")))
    kept = cleaning.keep_labelled_complete(parsed)
    scaled = cleaning.standardize(kept, ["path"], ddof=1)
    rolled = rolling(scaled, ["path"], [LABEL, "line_no"],
                     [("chest_acc_x_mean", "mean", "chest_acc_x"),
                      ("chest_acc_y_std", "std", "chest_acc_y"),
                      ("ankle_gyro_z_max", "max", "ankle_gyro_z")],
                     preceding=50, following=50)
    # infinite values give NaN statistics, which stay; only missing ones go
    return rolled.where(" AND ".join(f"{c} IS NOT NULL" for c in ROLLING_STATS))


def dropped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed log file: lines dropped as unlabelled or incomplete."""
    return cleaning.dropped_rows(scan_delimited_log(spark, folder), ["path"])


def preprocess_logs(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole cleaning job over landed logs, writing one processed output per input file.

    Output goes to ``<output>/processed_path=<processed name of the file>``
    as CSV with a header, replacing the earlier output as a whole; by default
    each input folder has an output folder of its own.  The
    returned rows are read back from what was written.
    """
    path = output or source_output(spark, "processed_logs", folder)
    rows = preprocessed(spark, folder).withColumn("processed_path", processed_name(F.col("path")))
    (rows.select("path", "line_no", "subject_id", *CHANNELS, LABEL, *ROLLING_STATS, "processed_path")
     .hint("rebalance", "processed_path").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("processed_path").option("header", True).csv(path))
    schema = ", ".join(["path string", "line_no bigint", "subject_id bigint"]
                       + [f"{c} double" for c in CHANNELS] + [f"{LABEL} int"]
                       + [f"{c} double" for c in ROLLING_STATS] + ["processed_path string"])
    written = spark.read.schema(schema).option("header", True).csv(path)
    return written.select(*PREPROCESS_COLUMNS)


# --- Reference SQL -----------------------------------------------------------

_NUM = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _scan_sql(tokens: str, text: str, keep: str) -> str:
    fields = ", ".join(
        f"CASE WHEN t[{i + 1}] = 'NaN' THEN 'NaN'::FLOAT "
        f"WHEN regexp_matches(t[{i + 1}], '{_NUM}') THEN TRY_CAST(t[{i + 1}] AS FLOAT) END AS {c}"
        for i, c in enumerate(CHANNELS))
    label = (f"CASE WHEN regexp_matches(t[24], '^[+-]?[0-9]+$') "
             f"THEN TRY_CAST(t[24] AS INTEGER) END AS activity_label")
    return (f"WITH s AS (SELECT path, line_no, {text} AS x FROM log_lines "
            f"WHERE suffix(path, '.log')), "
            f"p AS (SELECT path, line_no, {tokens} AS t FROM s WHERE {keep}) "
            f"SELECT path, line_no, {fields}, {label} FROM p")


SCAN_DELIMITED_LOG_SQL = _scan_sql("string_split(x, ' ')", "regexp_replace(line, '\\r$', '')",
                                   "x <> ''")
SCAN_WHITESPACE_LOG_SQL = _scan_sql(
    "regexp_split_to_array(x, '[ \\t\\r\\n\\f\\v]+')",
    "regexp_replace(line, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g')", "x <> ''")

_LAST = "regexp_extract(path, '[^/]*$')"
_SUBJECT = (f"CASE WHEN instr({_LAST}, 'subject') > 0 THEN TRY_CAST(NULLIF(regexp_extract("
            f"substr({_LAST}, instr({_LAST}, 'subject') + 7), '^[0-9]+'), '') AS BIGINT) END")

SCAN_BY_SUFFIX_SQL = f"""
SELECT path, {_SUBJECT} AS subject_id, count(*) AS lines,
       count(*) FILTER (WHERE regexp_replace(line, '^[ \\t\\r\\n\\f\\v]+|[ \\t\\r\\n\\f\\v]+$', '', 'g') = '')
         AS blank_lines
FROM log_lines WHERE suffix(path, '.log') GROUP BY path
"""

SUBJECT_FROM_PATH_SQL = f"SELECT DISTINCT path, {_SUBJECT} AS subject_id FROM log_lines"

OUTPUT_NAME_SQL = """
SELECT DISTINCT path, regexp_replace(path, '([^/]*)\\.log$', 'processed_\\1.csv') AS processed_path
FROM log_lines WHERE suffix(path, '.log')
"""

_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT {c}::VARCHAR IN ('nan', '-nan')"
                         for c in CHANNELS)
_ZS = ", ".join(
    f"CASE WHEN stddev_samp({c}::DOUBLE) OVER s IS NULL OR stddev_samp({c}::DOUBLE) OVER s = 0 "
    f"THEN 0.0 ELSE ({c}::DOUBLE - avg({c}::DOUBLE) OVER s) / stddev_samp({c}::DOUBLE) OVER s "
    f"END AS {c}" for c in CHANNELS)

PREPROCESS_LOGS_SQL = f"""
WITH sc AS ({SCAN_DELIMITED_LOG_SQL}),
k AS (SELECT * FROM sc WHERE activity_label IS NOT NULL AND activity_label <> 0 AND {_COMPLETE}),
z AS (SELECT path, line_no, activity_label, {_ZS} FROM k WINDOW s AS (PARTITION BY path)),
r AS (
  SELECT path, line_no, {_SUBJECT} AS subject_id, activity_label, chest_acc_x, ecg_1, arm_mag_z,
         avg(chest_acc_x) OVER w AS chest_acc_x_mean,
         stddev_samp(chest_acc_y) OVER w AS chest_acc_y_std,
         max(ankle_gyro_z) OVER w AS ankle_gyro_z_max
  FROM z WINDOW w AS (PARTITION BY path ORDER BY activity_label, line_no
                      ROWS BETWEEN 50 PRECEDING AND 50 FOLLOWING))
SELECT * FROM r
WHERE chest_acc_x_mean IS NOT NULL AND chest_acc_y_std IS NOT NULL AND ankle_gyro_z_max IS NOT NULL
"""

_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in [*CHANNELS, LABEL])
_ANY_MISSING = " OR ".join(f"{c} IS NULL OR {c}::VARCHAR IN ('nan', '-nan')" for c in CHANNELS)

REJECTED_BY_FILE_SQL = f"""
WITH sc AS ({SCAN_DELIMITED_LOG_SQL})
SELECT path, count(*) AS rows, count(*) FILTER (WHERE {_ANY_NULL}) AS rejected
FROM sc GROUP BY path
"""

DROPPED_LINES_SQL = f"""
WITH sc AS ({SCAN_DELIMITED_LOG_SQL})
SELECT path, count(*) AS rows,
       count(*) FILTER (WHERE activity_label IS NULL OR activity_label = 0) AS unlabelled,
       count(*) FILTER (WHERE activity_label IS NOT NULL AND activity_label <> 0
                        AND ({_ANY_MISSING})) AS incomplete
FROM sc GROUP BY path
"""
