"""Explained anomalies, daily routines, failing sensors and detector runs over new data."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carelytics.operators import deviations as operators
from carelytics.operators.forest import tree_samples
from carelytics.plans import detection, deviations
from carelytics.schemas import FACT_CHANNELS
from compare import diff

FACTS = "timestamp timestamp_ntz, activity_id long, " + ", ".join(f"{c} double" for c in FACT_CHANNELS) + ", subject_id long"


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", [
    (deviations.explain_anomalies, deviations.EXPLAIN_ANOMALIES_SQL),
    (deviations.routine_deviations, deviations.ROUTINE_DEVIATIONS_SQL),
    (deviations.sensor_channel_health, deviations.SENSOR_CHANNEL_HEALTH_SQL)])
def test_reports_match_sql(spark, data_dir, job, sql, name):
    folder = os.path.join(data_dir, name)
    problem = diff(job(spark, folder), sql, folder)
    assert problem is None, problem


def fact(when: dt.datetime, activity: int = 1, subject: int = 1, **values: float) -> tuple:
    return (when, activity, *[values.get(c, 0.0) for c in FACT_CHANNELS], subject)


def test_worked_routine(spark):
    """Seven days of walking at eight, a gap, then half of a day spent otherwise."""
    day = lambda n, hour=8, minute=0: dt.datetime(2024, 3, 1, hour, minute) + dt.timedelta(days=n)
    rows = [fact(day(n, minute=m), 4) for n in (0, 1, 2, 3, 4, 5, 6) for m in (0, 1)] + [fact(day(20), 4), fact(day(20, 9), 4), fact(day(21), 5)]
    got = operators.routine_deviations(spark.createDataFrame(rows, FACTS)).orderBy("day").collect()
    assert [(r.day, r.readings) for r in got] == [(dt.date(2024, 3, 21), 2), (dt.date(2024, 3, 22), 1)]
    assert [r.deviation for r in got] == pytest.approx([0.5, 1.0])


def test_worked_explanation(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [fact(start + dt.timedelta(minutes=i), ecg_1=float(i % 2), arm_acc_x=float(i % 2), ecg_2=float("inf") if i == 9 else 1.0) for i in range(10)]
    flags = spark.createDataFrame([(1, r[0], 1) for r in rows[8:]] * 2 + [(2, start, 1), (1, start, 0)], "subject_id long, timestamp timestamp_ntz, is_anomaly int")
    got = operators.explain_anomalies(
        flags, spark.createDataFrame(rows, FACTS), spark.createDataFrame([(1, "Standing")], "activity_type_id long, activity_name string"),
        spark.createDataFrame([("ecg_1", 2)], "channel string, sensor_id long"),
        spark.createDataFrame([(2, "chest", "ecg")], "sensor_id long, sensor_location string, sensor_type string")).orderBy("timestamp").collect()
    # both channels depart equally, and the first by name counts
    assert [(r.channel, r.value, r.sensor_type, r.activity_name) for r in got] == [("arm_acc_x", 0.0, None, "Standing"), ("arm_acc_x", 1.0, None, "Standing")]
    assert got[0].departure == pytest.approx(0.5 / (10 * 0.25 / 9) ** 0.5)


def test_trees_draw_from_the_whole_table(spark):
    rows = spark.range(50_000).select(F.col("id").alias("subject_id"), F.lit(0).alias("timestamp"))
    drawn = tree_samples(rows, ["subject_id", "timestamp"], 100, 256, 2 * 256 / 50_000, 42).cache()
    assert {r["count"] for r in drawn.groupBy("tree_id").count().collect()} == {256}
    # 100 samples of 256 among 50,000 rows meet about 20,000 different ones
    assert 19_500 < drawn.select("subject_id").distinct().count() < 20_600
    whole = tree_samples(rows, ["subject_id", "timestamp"], 100, 256, 1.0, 42)
    assert whole.select("tree_id", "subject_id").exceptAll(drawn.select("tree_id", "subject_id")).count() == 0


def test_new_facts_are_scored_once(spark, data_dir, scratch):
    folder, target = os.path.join(data_dir, "odd"), os.path.join(scratch, "new-scores")
    stored = spark.read.parquet(os.path.join(folder, "longterm_anomalies.parquet"))
    key = ["subject_id", "timestamp"]
    new = detection.score_new_facts(spark, folder, target)
    assert new.count() == new.select(*key).distinct().count() > 0
    assert new.join(stored, key).count() == 0
    missing = " OR ".join(f"{c} IS NULL OR isnan({c})" for c in FACT_CHANNELS)
    left = spark.read.parquet(os.path.join(folder, "longterm_facts.parquet")).join(stored, key, "left_anti").join(new, key, "left_anti")
    assert left.where(f"NOT ({missing})").count() == 0
    assert new.where("(anomaly_score < 0) <> (is_anomaly = 1)").count() == 0
    assert detection.score_new_facts(spark, folder, target).count() == 0
    assert spark.read.parquet(target).count() == stored.count() + new.count()
