"""Jobs over parsed wearable recordings (the ``raw_recordings`` table).

Each function takes a session and the folder holding the tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
plain SQL over the tables (as views of the same names); tests compare the
two.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.operators import cleaning, warehouse
from carelytics.operators.rolling import rolling
from carelytics.schemas import CHANNELS, LABEL, ROLLING_STATS
from carelytics.session import source_output
from carelytics.sources.tables import read_table

OUTPUT_COLUMNS = ["subject_id", "line_no", LABEL, "chest_acc_x", "ecg_1", "arm_mag_z",
                  *ROLLING_STATS]


def recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Recording rows, one per (file_name, line_no), with the subject id."""
    return cleaning.recording_rows(read_table(spark, folder, "raw_recordings"))


def labelled_complete(spark: SparkSession, folder: str) -> DataFrame:
    rows = recordings(spark, folder)
    return cleaning.keep_labelled_complete(rows).select("subject_id", "line_no", *CHANNELS, LABEL)


def filter_labelled_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled, complete recording rows (the first cleaning step)."""
    return labelled_complete(spark, folder)


def dropped_by_subject(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the first cleaning step drops, per subject, as unlabelled or incomplete."""
    return cleaning.dropped_rows(recordings(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "raw_recordings").dropDuplicates(["file_name", "line_no"])
    return cleaning.label_distribution(rows, ["file_name"])


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "raw_recordings").dropDuplicates(["file_name", "line_no"])
    return cleaning.profile_columns(rows)


def recording_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quality_report(read_table(spark, folder, "raw_recordings"))


def column_moments(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.channel_moments(labelled_complete(spark, folder), ["subject_id"])


def zscore_sample(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.standardize(labelled_complete(spark, folder), ["subject_id"], ddof=1)


def zscore_population(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.standardize(labelled_complete(spark, folder), ["subject_id"], ddof=0)


def centred_statistics(standardised: DataFrame, half_width: int = 50) -> DataFrame:
    """Mean of chest x, deviation of chest y, max of ankle gyro z over a centred frame.

    Rows are ordered by activity label, then line, as the original job
    does, so frames cross label changes.
    """
    return rolling(standardised, ["subject_id"], [LABEL, "line_no"],
                   [("chest_acc_x_mean", "mean", "chest_acc_x"),
                    ("chest_acc_y_std", "std", "chest_acc_y"),
                    ("ankle_gyro_z_max", "max", "ankle_gyro_z")],
                   preceding=half_width, following=half_width)


def trailing_statistics(standardised: DataFrame, rows: int = 50,
                        keep_position: str | None = None) -> DataFrame:
    """The same three statistics over the row and the ``rows - 1`` before it, null until full."""
    rolled = rolling(standardised, ["subject_id"], ["line_no"],
                     [("chest_acc_x_mean", "mean", "chest_acc_x"),
                      ("chest_acc_y_std", "std", "chest_acc_y"),
                      ("ankle_gyro_z_max", "max", "ankle_gyro_z")],
                     preceding=rows - 1, frame_count="_frame", keep_position=keep_position)
    full = F.col("_frame") == rows
    return rolled.withColumns({c: F.when(full, F.col(c)) for c in ROLLING_STATS})


def rolling_centered(spark: SparkSession, folder: str) -> DataFrame:
    return centred_statistics(zscore_sample(spark, folder)).select(
        "subject_id", "line_no", LABEL, *ROLLING_STATS)


def rolling_trailing(spark: SparkSession, folder: str) -> DataFrame:
    return trailing_statistics(zscore_population(spark, folder)).select(
        "subject_id", "line_no", LABEL, *ROLLING_STATS)


def cleaned(spark: SparkSession, folder: str, row_index: str | None = None,
            rows: int = 50) -> DataFrame:
    """Second cleaning variant: population z-score, trailing statistics, warm-up dropped.

    With ``row_index`` each remaining row also gets its 0-based index among
    its subject's remaining rows in line order: exactly the first
    ``rows - 1`` kept rows are dropped, so it is the window position minus
    ``rows - 1``, and no second numbering pass is needed.
    """
    rolled = trailing_statistics(zscore_population(spark, folder), rows,
                                 keep_position="_pos" if row_index else None)
    kept = rolled.where(F.col("_frame") == rows).drop("_frame")
    if row_index:
        kept = kept.withColumn(row_index, F.col("_pos") - (rows - 1)).drop("_pos")
    return kept


def write_processed(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """One output folder per subject, replacing the earlier output as a whole."""
    writer = (df.select("subject_id", *CHANNELS, LABEL, *ROLLING_STATS, "line_no")
              .hint("rebalance", "subject_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
              .partitionBy("subject_id"))
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def read_processed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    schema = ", ".join([f"{c} double" for c in CHANNELS] + [f"{LABEL} int"]
                       + [f"{c} double" for c in ROLLING_STATS]
                       + ["line_no bigint", "subject_id bigint"])
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def clean_recordings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole second cleaning job: clean, write one output per subject, return the rows written.

    Output is Parquet under ``<output>/subject_id=<id>``, by default in a
    folder of its own for each input folder; ``write_processed``
    also writes CSV with a header for consumers that want text files.
    """
    path = output or source_output(spark, "processed_recordings", folder)
    write_processed(cleaned(spark, folder), path)
    return read_processed(spark, path).select(*OUTPUT_COLUMNS)


def assign_timestamps(spark: SparkSession, folder: str, start: datetime = warehouse.DEFAULT_START,
                      step_seconds: float = 60.0) -> DataFrame:
    stamped = warehouse.assign_timestamps(labelled_complete(spark, folder),
                                          start=start, step_seconds=step_seconds)
    return stamped.select("subject_id", "line_no", "timestamp")


def assign_category(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return warehouse.assign_category(labelled_complete(spark, folder), seed).select(
        "subject_id", "line_no", "activity_id")


# --- Reference SQL -----------------------------------------------------------
# NaN and infinity are tested on the text form: a SQL engine may fold
# isnan() to false from Parquet min/max statistics, which leave NaN out.

_SUBJECT = "CAST(regexp_extract(file_name, 'subject([0-9]+)', 1) AS BIGINT)"
_COMPLETE = " AND ".join(f"{c} IS NOT NULL AND NOT {c}::VARCHAR IN ('nan', '-nan')" for c in CHANNELS)
_CH = ", ".join(CHANNELS)

LABELLED_COMPLETE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (file_name, line_no) * FROM raw_recordings)
SELECT {_SUBJECT} AS subject_id, line_no, {_CH}, activity_label
FROM r
WHERE activity_label IS NOT NULL AND activity_label <> 0 AND {_COMPLETE}
"""

LABEL_DISTRIBUTION_SQL = """
WITH r AS (SELECT DISTINCT ON (file_name, line_no) * FROM raw_recordings)
SELECT file_name, activity_label, count(*) AS row_count
FROM r WHERE activity_label IS NOT NULL
GROUP BY file_name, activity_label
"""

COLUMN_MOMENTS_SQL = f"""
WITH k AS ({LABELLED_COMPLETE_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT subject_id, '{c}' AS channel, count(*) AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev_samp, stddev_pop({c}::DOUBLE) AS stddev_pop "
    f"FROM k GROUP BY subject_id" for c in CHANNELS)


def _zscore_sql(kind: str) -> str:
    cols = ", ".join(
        f"CASE WHEN {kind}({c}::DOUBLE) OVER s IS NULL OR {kind}({c}::DOUBLE) OVER s = 0 "
        f"THEN 0.0 ELSE ({c}::DOUBLE - avg({c}::DOUBLE) OVER s) / {kind}({c}::DOUBLE) OVER s "
        f"END AS {c}" for c in CHANNELS)
    return (f"WITH k AS ({LABELLED_COMPLETE_SQL}) SELECT subject_id, line_no, {cols}, "
            f"activity_label FROM k WINDOW s AS (PARTITION BY subject_id)")


ZSCORE_SAMPLE_SQL = _zscore_sql("stddev_samp")
ZSCORE_POPULATION_SQL = _zscore_sql("stddev_pop")

ROLLING_CENTERED_SQL = f"""
WITH z AS ({ZSCORE_SAMPLE_SQL})
SELECT subject_id, line_no, activity_label,
       avg(chest_acc_x) OVER w AS chest_acc_x_mean,
       stddev_samp(chest_acc_y) OVER w AS chest_acc_y_std,
       max(ankle_gyro_z) OVER w AS ankle_gyro_z_max
FROM z
WINDOW w AS (PARTITION BY subject_id ORDER BY activity_label, line_no
             ROWS BETWEEN 50 PRECEDING AND 50 FOLLOWING)
"""

_TRAILING = """
SELECT subject_id, line_no, activity_label, chest_acc_x, ecg_1, arm_mag_z,
       count(*) OVER w AS frame_rows,
       avg(chest_acc_x) OVER w AS m, stddev_samp(chest_acc_y) OVER w AS s,
       max(ankle_gyro_z) OVER w AS x
FROM z
WINDOW w AS (PARTITION BY subject_id ORDER BY line_no ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
"""

ROLLING_TRAILING_SQL = f"""
WITH z AS ({ZSCORE_POPULATION_SQL}), t AS ({_TRAILING})
SELECT subject_id, line_no, activity_label,
       CASE WHEN frame_rows = 50 THEN m END AS chest_acc_x_mean,
       CASE WHEN frame_rows = 50 THEN s END AS chest_acc_y_std,
       CASE WHEN frame_rows = 50 THEN x END AS ankle_gyro_z_max
FROM t
"""

CLEAN_RECORDINGS_SQL = f"""
WITH z AS ({ZSCORE_POPULATION_SQL}), t AS ({_TRAILING})
SELECT subject_id, line_no, activity_label, chest_acc_x, ecg_1, arm_mag_z,
       m AS chest_acc_x_mean, s AS chest_acc_y_std, x AS ankle_gyro_z_max
FROM t WHERE frame_rows = 50
"""

ASSIGN_TIMESTAMPS_SQL = f"""
WITH k AS ({LABELLED_COMPLETE_SQL})
SELECT subject_id, line_no,
       TIMESTAMP '2023-01-01 00:00:00'
         + (row_number() OVER (PARTITION BY subject_id ORDER BY line_no) - 1) * INTERVAL 1 MINUTE
         AS timestamp
FROM k
"""

ASSIGN_CATEGORY_SQL = f"""
WITH k AS ({LABELLED_COMPLETE_SQL})
SELECT subject_id, line_no,
       CAST(1 + (CAST(('0x' || substr(md5('42|' || subject_id || '|' || line_no), 1, 16)) AS UBIGINT)
                 % 12) AS BIGINT) AS activity_id
FROM k
"""

PROFILE_COLUMNS_SQL = """
WITH r AS (SELECT DISTINCT ON (file_name, line_no) * FROM raw_recordings)
""" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, 'float' AS data_type, "
     f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {c}::VARCHAR IN ('nan', '-nan')) AS present, "
     f"count(*) FILTER (WHERE {c} IS NULL OR {c}::VARCHAR IN ('nan', '-nan')) AS missing, "
     f"count(*) FILTER (WHERE {c}::VARCHAR IN ('nan', '-nan')) AS nan_count, "
     f"count(*) FILTER (WHERE {c} IS NULL OR {c}::VARCHAR IN ('nan', '-nan')) > 0 AS any_missing FROM r"
     for c in CHANNELS]
    + ["SELECT 'activity_label', 'int', count(activity_label), "
       "count(*) FILTER (WHERE activity_label IS NULL), 0, "
       "count(*) FILTER (WHERE activity_label IS NULL) > 0 FROM r"])

_ANY_MISSING = " OR ".join(f"{c} IS NULL OR {c}::VARCHAR IN ('nan', '-nan')" for c in CHANNELS)
_ANY_INF = " OR ".join(f"{c}::VARCHAR IN ('inf', '-inf')" for c in CHANNELS)
_KEPT = f"activity_label IS NOT NULL AND activity_label <> 0 AND NOT ({_ANY_MISSING})"

RECORDING_QUALITY_REPORT_SQL = f"""
WITH s AS (SELECT file_name, count(*) AS rows FROM raw_recordings GROUP BY file_name),
r AS (SELECT DISTINCT ON (file_name, line_no) * FROM raw_recordings),
f AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE activity_label = 0) AS unlabelled,
         count(*) FILTER (WHERE activity_label IS NULL) AS unknown_label,
         count(*) FILTER (WHERE {_ANY_MISSING}) AS incomplete,
         count(*) FILTER (WHERE {_ANY_INF}) AS infinite,
         count(*) FILTER (WHERE {_KEPT}) AS kept,
         {" + ".join(f"CASE WHEN count(DISTINCT {c}) FILTER (WHERE {_KEPT}) = 1 THEN 1 ELSE 0 END"
                     for c in CHANNELS)} AS stuck_channels
  FROM r GROUP BY file_name)
SELECT f.file_name, {_SUBJECT.replace('file_name', 'f.file_name')} AS subject_id, s.rows, f.lines,
       s.rows - f.lines AS repeated_rows, unlabelled, unknown_label, incomplete, infinite, kept,
       CAST(stuck_channels AS INTEGER) AS stuck_channels
FROM f JOIN s USING (file_name)
"""

DROPPED_BY_SUBJECT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (file_name, line_no) *, {_SUBJECT} AS subject_id FROM raw_recordings)
SELECT subject_id, count(*) AS rows,
       count(*) FILTER (WHERE activity_label IS NULL OR activity_label = 0) AS unlabelled,
       count(*) FILTER (WHERE activity_label IS NOT NULL AND activity_label <> 0
                        AND ({_ANY_MISSING})) AS incomplete
FROM r GROUP BY subject_id
"""
