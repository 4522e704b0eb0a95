"""Reports over the star schema: facts joined to the dimensions.

Each function reads the tables it needs from ``folder`` and returns a
DataFrame; the matching ``*_SQL`` constant states the result in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.operators import activity, warehouse
from carelytics.schemas import CHANNEL_SENSOR, FACT_CHANNELS, FACT_COLUMNS
from carelytics.sources.tables import distinct_facts, read_facts, read_table


def activity_features(spark: SparkSession, folder: str) -> DataFrame:
    """How ECG level and chest movement differ by activity."""
    return activity.activity_features(read_facts(spark, folder))


def activity_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return activity.activity_patterns(read_facts(spark, folder),
                                      read_table(spark, folder, "subject_dim"),
                                      read_table(spark, folder, "activity_dim"))


def sensor_performance(spark: SparkSession, folder: str, activity_name: str = "Running") -> DataFrame:
    activities = read_table(spark, folder, "activity_dim")
    wanted = activities.where(F.col("activity_name") == activity_name).select(F.col("activity_type_id").alias("activity_id"))
    # other activities go before repeated readings are looked for
    facts = read_table(spark, folder, "activity_facts").select(*FACT_COLUMNS).join(wanted, "activity_id", "left_semi")
    return activity.sensor_performance(distinct_facts(facts), activities, activity_name)


def facts_with_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return activity.facts_with_subjects(read_facts(spark, folder),
                                        read_table(spark, folder, "subject_dim"))


def facts_with_activities(spark: SparkSession, folder: str) -> DataFrame:
    return activity.facts_with_activities(read_facts(spark, folder),
                                          read_table(spark, folder, "activity_dim"))


def subject_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.subject_activity_summary(read_facts(spark, folder),
                                             read_table(spark, folder, "activity_dim"))


def slice_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return activity.slice_by_sensor(read_facts(spark, folder),
                                    read_table(spark, folder, "sensor_dim"))


def slice_by_subject_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return activity.slice_by_subject_attributes(read_facts(spark, folder),
                                                read_table(spark, folder, "subject_dim"))


def channel_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return activity.channel_quantiles(read_facts(spark, folder))


def sensor_timeseries(spark: SparkSession, folder: str, bucket: str = "1 minute") -> DataFrame:
    return activity.sensor_timeseries(read_facts(spark, folder), bucket)


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_activity(read_facts(spark, folder))


def recording_sessions(spark: SparkSession, folder: str, max_gap_seconds: int = 120) -> DataFrame:
    return activity.recording_sessions(read_facts(spark, folder), max_gap_seconds)


def rolling_features_full(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_channel_features(read_facts(spark, folder), 49, True)


def rolling_features_partial(spark: SparkSession, folder: str) -> DataFrame:
    return activity.rolling_channel_features(read_facts(spark, folder), 50, False)


def facts_preview(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.preview(read_facts(spark, folder))


def activity_id_lookup(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Activity id of each listed name by exact match (null when unknown).

    By default the list is every name in the dimension plus two that do
    not match ('running' differs in case, 'Unknown' is absent).
    """
    dim = read_table(spark, folder, "activity_dim")
    if names is None:
        wanted = dim.select("activity_name").union(
            spark.createDataFrame([("running",), ("Unknown",)], "activity_name string"))
    else:
        wanted = spark.createDataFrame([(n,) for n in names], "activity_name string")
    ids = dim.groupBy("activity_name").agg(F.min("activity_type_id").alias("activity_id"))
    return wanted.distinct().join(ids, "activity_name", "left")


# --- Reference SQL -----------------------------------------------------------

_FACTS = "(SELECT DISTINCT ON (subject_id, timestamp) * FROM activity_facts)"

ACTIVITY_FEATURES_SQL = f"""
SELECT activity_id, avg(ecg_1) AS avg_ecg_1, avg(ecg_2) AS avg_ecg_2,
       stddev_samp(chest_acc_x) AS chest_acc_x_deviation,
       stddev_samp(chest_acc_y) AS chest_acc_y_deviation,
       stddev_samp(chest_acc_z) AS chest_acc_z_deviation,
       CAST(floor(epoch(max(timestamp)) - epoch(min(timestamp))) AS BIGINT)
         AS activity_duration_seconds,
       stddev_samp(chest_acc_x) + stddev_samp(chest_acc_y) AS activity_intensity
FROM {_FACTS} f WHERE activity_id <> 0 GROUP BY activity_id
"""

ACTIVITY_PATTERNS_SQL = f"""
SELECT f.subject_id, a.activity_name, count(*) AS activity_count
FROM {_FACTS} f
JOIN subject_dim s ON f.subject_id = s.subject_id
JOIN activity_dim a ON f.activity_id = a.activity_type_id
GROUP BY f.subject_id, a.activity_name
"""

SENSOR_PERFORMANCE_SQL = f"""
SELECT f.timestamp, f.chest_acc_x, f.chest_acc_y, f.chest_acc_z
FROM {_FACTS} f JOIN activity_dim a ON f.activity_id = a.activity_type_id
WHERE a.activity_name = 'Running'
"""

_FACT_LIST = ", ".join(f"f.{c}" for c in FACT_COLUMNS)

FACTS_WITH_SUBJECTS_SQL = f"""
SELECT {_FACT_LIST}, s.age, s.gender, s.height, s.weight, s.medical_history
FROM {_FACTS} f JOIN subject_dim s ON f.subject_id = s.subject_id
"""

FACTS_WITH_ACTIVITIES_SQL = f"""
SELECT {_FACT_LIST}, a.activity_name, a.duration_minutes
FROM {_FACTS} f JOIN activity_dim a ON f.activity_id = a.activity_type_id
"""

SUBJECT_ACTIVITY_SUMMARY_SQL = f"""
SELECT f.subject_id, a.activity_name, count(*) AS readings,
       min(f.timestamp) AS first_seen, max(f.timestamp) AS last_seen,
       avg(f.ecg_1) AS avg_ecg_1,
       stddev_samp(f.chest_acc_x) + stddev_samp(f.chest_acc_y) AS activity_intensity
FROM {_FACTS} f JOIN activity_dim a ON f.activity_id = a.activity_type_id
GROUP BY f.subject_id, a.activity_name
"""

SLICE_BY_SENSOR_SQL = f"""
WITH v AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT {CHANNEL_SENSOR[c]} AS sensor_id, {c} AS value FROM {_FACTS} f WHERE {c} IS NOT NULL"
    for c in FACT_CHANNELS) + """
)
SELECT s.sensor_id, s.sensor_location, s.sensor_type, s.units,
       count(*) AS value_count, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM v JOIN sensor_dim s ON v.sensor_id = s.sensor_id
GROUP BY s.sensor_id, s.sensor_location, s.sensor_type, s.units
"""

SLICE_BY_SUBJECT_ATTRIBUTES_SQL = f"""
SELECT s.gender, s.medical_history, CAST(10 * floor(s.age / 10) AS BIGINT) AS age_band,
       count(DISTINCT f.subject_id) AS subjects, count(*) AS readings,
       avg(f.ecg_1) AS avg_ecg_1, avg(f.ecg_2) AS avg_ecg_2
FROM {_FACTS} f JOIN subject_dim s ON f.subject_id = s.subject_id
GROUP BY s.gender, s.medical_history, CAST(10 * floor(s.age / 10) AS BIGINT)
"""

SENSOR_TIMESERIES_SQL = f"""
WITH b AS (SELECT *, date_trunc('minute', timestamp) AS bucket_start FROM {_FACTS} f)
""" + "\nUNION ALL\n".join(
    f"SELECT subject_id, bucket_start, '{c}' AS channel, count({c}) AS value_count, "
    f"avg({c}) AS mean_value, min({c}) AS min_value, max({c}) AS max_value "
    f"FROM b GROUP BY subject_id, bucket_start HAVING count({c}) > 0" for c in FACT_CHANNELS)

DAILY_ACTIVITY_SQL = f"""
WITH c AS (
  SELECT subject_id, CAST(timestamp AS DATE) AS day, activity_id, count(*) AS readings
  FROM {_FACTS} f GROUP BY ALL)
SELECT subject_id, day, activity_id, readings,
       readings / sum(readings) OVER (PARTITION BY subject_id, day) AS day_share
FROM c
"""

RECORDING_SESSIONS_SQL = f"""
WITH o AS (
  SELECT subject_id, timestamp,
         lag(timestamp) OVER (PARTITION BY subject_id ORDER BY timestamp) AS prev
  FROM {_FACTS} f),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR timestamp - prev > INTERVAL 2 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY subject_id ORDER BY timestamp) AS session
  FROM o)
SELECT subject_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS readings
FROM s GROUP BY subject_id, session
"""


def _rolling_features_sql(preceding: int, full: bool) -> str:
    cols = []
    for c in FACT_CHANNELS:
        if full:
            cond = f"count({c}) OVER w = {preceding + 1}"
            cols.append(f"CASE WHEN {cond} THEN avg({c}) OVER w END AS {c}_mean")
            cols.append(f"CASE WHEN {cond} THEN stddev_samp({c}) OVER w END AS {c}_std")
        else:
            cols.append(f"avg({c}) OVER w AS {c}_mean")
            cols.append(f"stddev_samp({c}) OVER w AS {c}_std")
    body = (f"SELECT subject_id, timestamp, {', '.join(cols)} FROM {_FACTS} f "
            f"WINDOW w AS (PARTITION BY subject_id ORDER BY timestamp "
            f"ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW)")
    if not full:
        return body
    names = [f"{c}_{k}" for c in FACT_CHANNELS for k in ("mean", "std")]
    return f"SELECT * FROM ({body}) WHERE " + " AND ".join(f"{n} IS NOT NULL" for n in names)


ROLLING_FEATURES_FULL_SQL = _rolling_features_sql(49, True)
ROLLING_FEATURES_PARTIAL_SQL = _rolling_features_sql(50, False)

FACTS_PREVIEW_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM {_FACTS} f ORDER BY subject_id, timestamp LIMIT 5
"""

ACTIVITY_ID_LOOKUP_SQL = """
WITH names AS (SELECT activity_name FROM activity_dim
               UNION SELECT 'running' UNION SELECT 'Unknown')
SELECT n.activity_name, min(a.activity_type_id) AS activity_id
FROM names n LEFT JOIN activity_dim a ON n.activity_name = a.activity_name
GROUP BY n.activity_name
"""

STREAM_FACT_METRICS_SQL = f"""
WITH w AS (
  SELECT f.*, date_trunc('minute', f.timestamp) - k * INTERVAL 1 MINUTE AS window_start
  FROM {_FACTS} f, range(0, 5) r(k))
""" + "\nUNION ALL\n".join(
    f"SELECT subject_id, window_start, '{c}' AS channel, count({c}) AS value_count, "
    f"avg({c}) AS mean_value, min({c}) AS min_value, max({c}) AS max_value "
    f"FROM w GROUP BY subject_id, window_start HAVING count({c}) > 0" for c in FACT_CHANNELS)
