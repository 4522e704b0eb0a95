"""Reports on what departs from normal: anomalies explained, daily routines and failing sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelytics.operators import deviations
from carelytics.schemas import FACT_CHANNELS
from carelytics.sources.tables import distinct_facts, read_anomalies, read_facts, read_table


def explain_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Which channel and sensor departs most in each stored anomaly, and during which activity."""
    return deviations.explain_anomalies(read_anomalies(spark, folder), read_facts(spark, folder), *[
        read_table(spark, folder, name) for name in ("activity_dim", "sensor_channels", "sensor_dim")])


def routine_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day departs from what the subject usually does at which hour."""
    return deviations.routine_deviations(distinct_facts(read_table(spark, folder, "longterm_facts")))


def sensor_channel_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily shares of missing, stuck and implausible values for every subject and channel."""
    facts = deviations.all_facts(read_table(spark, folder, "activity_facts"), read_table(spark, folder, "longterm_facts"))
    return deviations.sensor_channel_health(facts, read_table(spark, folder, "sensor_channels"))


# --- Reference SQL -----------------------------------------------------------

_FACTS = "(SELECT DISTINCT ON (subject_id, timestamp) * FROM activity_facts)"
_FINITE = lambda c: f"CASE WHEN CAST({c} AS VARCHAR) NOT IN ('nan', 'inf', '-inf') THEN {c} END"

EXPLAIN_ANOMALIES_SQL = f"""
WITH f AS {_FACTS},
v AS ({" UNION ALL ".join(f"SELECT subject_id, timestamp, activity_id, '{c}' AS channel, {_FINITE(c)} AS value FROM f" for c in FACT_CHANNELS)}),
m AS (SELECT subject_id, channel, avg(value) AS mean, stddev_samp(value) AS dev FROM v GROUP BY ALL),
d AS (SELECT v.*, abs(value - mean) / dev AS departure FROM v JOIN m USING (subject_id, channel) WHERE dev > 0 AND value IS NOT NULL),
best AS (SELECT DISTINCT ON (subject_id, timestamp) d.* FROM d
         JOIN (SELECT DISTINCT subject_id, timestamp FROM activity_anomalies WHERE is_anomaly = 1) a USING (subject_id, timestamp)
         ORDER BY subject_id, timestamp, departure DESC, channel)
SELECT subject_id, timestamp, channel, value, departure, sensor_location, sensor_type, activity_name
FROM best LEFT JOIN sensor_channels USING (channel) LEFT JOIN sensor_dim USING (sensor_id)
LEFT JOIN activity_dim ON activity_id = activity_type_id
"""

ROUTINE_DEVIATIONS_SQL = """
WITH f AS (SELECT DISTINCT ON (subject_id, timestamp) subject_id, CAST(timestamp AS DATE) AS day, hour(timestamp) AS h, activity_id FROM longterm_facts),
days AS (SELECT subject_id, day, count(*) AS readings, row_number() OVER (PARTITION BY subject_id ORDER BY day) AS n FROM f GROUP BY subject_id, day),
s AS (SELECT subject_id, n, h, activity_id, count(*) / any_value(readings) AS share FROM f JOIN days USING (subject_id, day) GROUP BY ALL),
pairs AS (SELECT DISTINCT d.subject_id, d.n, s.h, s.activity_id FROM days d JOIN s ON s.subject_id = d.subject_id AND s.n BETWEEN d.n - 7 AND d.n),
apart AS (SELECT p.subject_id, p.n, abs(coalesce(sum(share) FILTER (s.n = p.n), 0) - coalesce(sum(share) FILTER (s.n < p.n), 0) / 7) AS x
          FROM pairs p JOIN s ON s.subject_id = p.subject_id AND s.h = p.h AND s.activity_id = p.activity_id AND s.n BETWEEN p.n - 7 AND p.n
          GROUP BY p.subject_id, p.n, p.h, p.activity_id)
SELECT subject_id, day, readings, sum(x) / 2 AS deviation FROM apart JOIN days USING (subject_id, n) WHERE n > 7 GROUP BY subject_id, day, readings
"""

SENSOR_CHANNEL_HEALTH_SQL = f"""
WITH f AS (SELECT DISTINCT ON (subject_id, timestamp) * FROM
           (SELECT 0 AS t, * FROM activity_facts UNION ALL BY NAME SELECT 1 AS t, * FROM longterm_facts) ORDER BY subject_id, timestamp, t),
v AS ({" UNION ALL ".join(f'''SELECT subject_id, CAST(timestamp AS DATE) AS day, '{c}' AS channel, {c} AS value,
      lag({c}) OVER (PARTITION BY subject_id, CAST(timestamp AS DATE) ORDER BY timestamp) AS before FROM f''' for c in FACT_CHANNELS)})
SELECT subject_id, day, channel, any_value(sensor_id) AS sensor_id, count(*) AS readings,
       count(*) FILTER (value IS NULL) / count(*) AS null_share, count(*) FILTER (CAST(value AS VARCHAR) = 'nan') / count(*) AS nan_share,
       count(*) FILTER (CAST(value AS VARCHAR) <> 'nan' AND value = before) / count(*) AS stuck_share,
       count(*) FILTER (CAST(value AS VARCHAR) <> 'nan' AND (value < min_value OR value > max_value)) / count(*) AS out_of_range_share
FROM v LEFT JOIN sensor_channels USING (channel) GROUP BY subject_id, day, channel
"""
