"""Monitoring and alert jobs: anomaly charts, scores, thresholds and feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelytics.operators import monitoring
from carelytics.session import table_path
from carelytics.sources.tables import read_anomalies, read_facts, read_table


def anomaly_rate_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.anomaly_rate_by_activity(read_anomalies(spark, folder),
                                               read_facts(spark, folder),
                                               read_table(spark, folder, "activity_dim"))


def anomaly_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.anomaly_occurrences(read_anomalies(spark, folder))


def health_score(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.health_score(read_anomalies(spark, folder))


def threshold_alert_rows(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.threshold_alerts(anomaly_occurrences(spark, folder),
                                       read_table(spark, folder, "alert_settings"))


def threshold_alerts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Alert rows for subject-hours above the subject's threshold, written for delivery."""
    path = output or table_path(spark, "threshold_alerts")
    threshold_alert_rows(spark, folder).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def activity_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.activity_drop_alerts(read_facts(spark, folder),
                                           read_table(spark, folder, "anomaly_dim"))


def subject_daily_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.subject_daily_dashboard(read_facts(spark, folder),
                                              read_anomalies(spark, folder))


def stakeholder_view(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.stakeholder_view(read_table(spark, folder, "viewer_access"),
                                       read_facts(spark, folder))


def caregiver_alert_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Alerts routed to every granted viewer, written to a feed table for delivery."""
    feed = monitoring.caregiver_alert_feed(read_table(spark, folder, "viewer_access"),
                                           threshold_alert_rows(spark, folder),
                                           activity_drop_alerts(spark, folder))
    path = output or table_path(spark, "caregiver_alert_feed")
    feed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- Reference SQL -----------------------------------------------------------

_FACTS = "(SELECT DISTINCT ON (subject_id, timestamp) * FROM activity_facts)"

ANOMALY_RATE_BY_ACTIVITY_SQL = f"""
SELECT a.activity_name, count(*) AS scored_rows,
       count(*) FILTER (WHERE x.is_anomaly = 1) AS anomalies,
       count(*) FILTER (WHERE x.is_anomaly = 1) / count(*) AS anomaly_rate
FROM activity_anomalies x
JOIN {_FACTS} f ON x.subject_id = f.subject_id AND x.timestamp = f.timestamp
JOIN activity_dim a ON f.activity_id = a.activity_type_id
GROUP BY a.activity_name
"""

ANOMALY_OCCURRENCES_SQL = """
SELECT subject_id, date_trunc('hour', timestamp) AS bucket_start, count(*) AS scored_rows,
       count(*) FILTER (WHERE is_anomaly = 1) AS anomalies,
       count(*) FILTER (WHERE is_anomaly = 1) / count(*) AS anomaly_rate,
       min(anomaly_score) AS min_score
FROM activity_anomalies GROUP BY ALL
"""

HEALTH_SCORE_SQL = """
SELECT subject_id, count(*) AS scored_rows,
       count(*) FILTER (WHERE is_anomaly = 1) / count(*) AS anomaly_rate,
       100 * (1 - count(*) FILTER (WHERE is_anomaly = 1) / count(*)) AS health_score
FROM activity_anomalies GROUP BY subject_id
"""

THRESHOLD_ALERTS_SQL = f"""
WITH o AS ({ANOMALY_OCCURRENCES_SQL}),
t AS (
  SELECT subject_id, max_anomaly_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id
                                 ORDER BY updated_at DESC, max_anomaly_rate DESC NULLS LAST) AS rn
    FROM alert_settings) WHERE rn = 1)
SELECT o.subject_id, o.bucket_start, o.scored_rows, o.anomaly_rate,
       coalesce(t.max_anomaly_rate, 0.1) AS threshold
FROM o LEFT JOIN t ON o.subject_id = t.subject_id
WHERE o.anomaly_rate > coalesce(t.max_anomaly_rate, 0.1)
"""

ACTIVITY_DROP_ALERTS_SQL = f"""
WITH m AS (
  SELECT subject_id, date_trunc('minute', timestamp) AS bucket_start,
         stddev_samp(chest_acc_x) + stddev_samp(chest_acc_y) AS intensity
  FROM {_FACTS} f GROUP BY ALL),
r AS (
  SELECT *, avg(intensity) OVER w AS trailing_mean, count(*) OVER w AS prior
  FROM m WHERE intensity IS NOT NULL
  WINDOW w AS (PARTITION BY subject_id ORDER BY bucket_start
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT r.subject_id, r.bucket_start, r.intensity, r.trailing_mean,
       d.anomaly_id, d.anomaly_name, d.severity
FROM r JOIN anomaly_dim d ON d.anomaly_name = 'Low activity'
WHERE r.prior = 5 AND r.intensity < 0.5 * r.trailing_mean
"""

SUBJECT_DAILY_DASHBOARD_SQL = f"""
WITH f AS (
  SELECT subject_id, CAST(timestamp AS DATE) AS day, count(*) AS readings,
         count(DISTINCT date_trunc('minute', timestamp)) AS worn_minutes,
         count(DISTINCT activity_id) FILTER (WHERE activity_id <> 0) AS activities
  FROM {_FACTS} x GROUP BY ALL),
a AS (
  SELECT subject_id, CAST(timestamp AS DATE) AS day, count(*) AS scored_rows,
         count(*) FILTER (WHERE is_anomaly = 1) AS anomalies
  FROM activity_anomalies GROUP BY ALL)
SELECT coalesce(f.subject_id, a.subject_id) AS subject_id, coalesce(f.day, a.day) AS day,
       coalesce(readings, 0) AS readings, coalesce(worn_minutes, 0) AS worn_minutes,
       coalesce(activities, 0) AS activities, coalesce(scored_rows, 0) AS scored_rows,
       coalesce(anomalies, 0) AS anomalies,
       CASE WHEN scored_rows > 0 THEN anomalies / scored_rows END AS anomaly_rate,
       CASE WHEN scored_rows > 0 THEN 100 * (1 - anomalies / scored_rows) END AS health_score
FROM f FULL OUTER JOIN a ON f.subject_id = a.subject_id AND f.day = a.day
"""

STAKEHOLDER_VIEW_SQL = f"""
WITH g AS (SELECT DISTINCT ON (viewer_id, subject_id) viewer_id, viewer_role, subject_id
           FROM viewer_access),
s AS (SELECT subject_id, count(*) AS readings, max(timestamp) AS last_seen, avg(ecg_1) AS e
      FROM {_FACTS} f GROUP BY subject_id)
SELECT g.viewer_id, g.subject_id, g.viewer_role, s.readings, s.last_seen,
       CASE WHEN g.viewer_role IN ('nurse', 'physician') THEN s.e END AS avg_ecg_1
FROM g JOIN s ON g.subject_id = s.subject_id
"""

CAREGIVER_ALERT_FEED_SQL = f"""
WITH g AS (SELECT DISTINCT ON (viewer_id, subject_id) viewer_id, viewer_role, subject_id
           FROM viewer_access),
t AS ({THRESHOLD_ALERTS_SQL}),
d AS ({ACTIVITY_DROP_ALERTS_SQL}),
al AS (
  SELECT subject_id, 'high_anomaly_rate' AS kind, bucket_start AS alert_time,
         anomaly_rate AS value FROM t
  UNION ALL
  SELECT subject_id, 'low_activity', bucket_start, intensity FROM d)
SELECT g.viewer_id, g.viewer_role, al.subject_id, al.kind, al.alert_time, al.value
FROM al JOIN g ON al.subject_id = g.subject_id
"""
