"""Reports on how people's weeks change and on their heart rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.operators import trends
from carelytics.plans.recordings import recordings
from carelytics.sources.tables import read_table


def subject_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's weeks, compared with the week before, from recent and long-term readings."""
    readings = [read_table(spark, folder, name).select("subject_id", "timestamp", "activity_id", F.lit(i).alias("priority"))
                for i, name in enumerate(("activity_facts", "longterm_facts"))]
    anomalies = [read_table(spark, folder, name).select("subject_id", "timestamp", "is_anomaly") for name in ("activity_anomalies", "longterm_anomalies")]
    return trends.weekly_trend(readings[0].union(readings[1]), anomalies[0].union(anomalies[1]))


def heart_rate_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Average heart rate of each person during each activity."""
    return trends.heart_rates(recordings(spark, folder).select("subject_id", "line_no", "ecg_1", "activity_label"))


# --- Reference SQL -----------------------------------------------------------

SUBJECT_WEEKLY_TREND_SQL = """
WITH f AS (SELECT DISTINCT ON (subject_id, timestamp) subject_id, timestamp, activity_id, CAST(date_trunc('week', timestamp) AS DATE) AS w FROM
           (SELECT 0 AS t, subject_id, timestamp, activity_id FROM activity_facts UNION ALL
            SELECT 1, subject_id, timestamp, activity_id FROM longterm_facts) ORDER BY subject_id, timestamp, t),
a AS (SELECT subject_id, CAST(date_trunc('week', timestamp) AS DATE) AS w, avg(CAST(is_anomaly = 1 AS INT)) AS rate FROM
      (SELECT * FROM activity_anomalies UNION ALL BY NAME SELECT * FROM longterm_anomalies) GROUP BY ALL),
n AS (SELECT subject_id, w, count(*) AS readings, count(DISTINCT date_trunc('minute', timestamp)) AS minutes FROM f GROUP BY ALL),
s AS (SELECT subject_id, w, activity_id, count(*) / any_value(readings) AS share FROM f JOIN n USING (subject_id, w) GROUP BY ALL),
l AS (SELECT subject_id, w, list(activity_id ORDER BY activity_id) AS ids, list(share ORDER BY activity_id) AS shares FROM s GROUP BY ALL),
d AS (SELECT subject_id, w, activity_id, share FROM s UNION ALL SELECT subject_id, w + 7, activity_id, -share FROM s),
c AS (SELECT subject_id, w, sum(abs(x)) / 2 AS apart FROM (SELECT subject_id, w, activity_id, sum(share) AS x FROM d GROUP BY ALL) GROUP BY ALL),
r AS (SELECT subject_id, w, coalesce(readings, 0) AS readings, coalesce(minutes, 0) AS minutes, coalesce(ids, []) AS ids, coalesce(shares, []) AS shares, rate
      FROM n FULL JOIN a USING (subject_id, w) LEFT JOIN l USING (subject_id, w))
SELECT r.subject_id, r.w AS week_start, r.readings, r.minutes AS worn_minutes, r.ids AS activity_ids, r.shares AS activity_shares, r.rate AS anomaly_rate,
       r.readings - p.readings AS readings_change, r.minutes - p.minutes AS worn_minutes_change,
       CASE WHEN r.readings > 0 AND p.readings > 0 THEN apart END AS activity_change, r.rate - p.rate AS anomaly_rate_change
FROM r LEFT JOIN r p ON p.subject_id = r.subject_id AND CAST(p.w + 7 AS DATE) = r.w LEFT JOIN c ON c.subject_id = r.subject_id AND CAST(c.w AS DATE) = r.w
"""

HEART_RATE_BY_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT ON (file_name, line_no) CAST(regexp_extract(file_name, 'subject([0-9]+)', 1) AS BIGINT) AS subject_id,
                  line_no, CAST(ecg_1 AS DOUBLE) AS x, activity_label FROM raw_recordings
           WHERE CAST(ecg_1 AS VARCHAR) NOT IN ('nan', 'inf', '-inf')),
m AS (SELECT subject_id, avg(x) + stddev_samp(x) AS high FROM e GROUP BY ALL),
b AS (SELECT subject_id, line_no, activity_label FROM e JOIN m USING (subject_id) WHERE x > high AND NOT EXISTS (
      SELECT 1 FROM e o WHERE o.subject_id = e.subject_id AND o.line_no BETWEEN e.line_no - 15 AND e.line_no + 15
      AND (o.x > e.x OR o.x = e.x AND o.line_no < e.line_no))),
i AS (SELECT subject_id, activity_label, line_no - lag(line_no) OVER (PARTITION BY subject_id ORDER BY line_no) AS gap FROM b)
SELECT subject_id, activity_label, count(*) AS intervals, 60 / avg(gap / 50) AS heart_rate, stddev_samp(gap / 50) AS interval_deviation
FROM i WHERE gap <= 100 AND activity_label <> 0 GROUP BY ALL
"""
