"""Weekly trends, heart rates and the rooms where residents were last noticed."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelytics.operators import trends as operators
from carelytics.operators.home import last_motions
from carelytics.plans import trends
from compare import diff


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", [
    (trends.subject_weekly_trend, trends.SUBJECT_WEEKLY_TREND_SQL),
    (trends.heart_rate_by_activity, trends.HEART_RATE_BY_ACTIVITY_SQL)])
def test_reports_match_sql(spark, data_dir, job, sql, name):
    folder = os.path.join(data_dir, name)
    problem = diff(job(spark, folder), sql, folder)
    assert problem is None, problem


def test_worked_weeks(spark):
    monday = dt.datetime(2024, 3, 4)
    at = lambda days, seconds, activity, priority=0: (1, monday + dt.timedelta(days=days, seconds=seconds), activity, priority)
    readings = spark.createDataFrame(
        [at(0, 0, 4), at(0, 0, 9, 1), at(0, 59, 4), at(6, 86399, 5), at(7, 0, 5), at(7, 60, 5), at(21, 0, 5)],
        "subject_id long, timestamp timestamp_ntz, activity_id long, priority int")
    flags = spark.createDataFrame([(1, monday, 1), (1, monday, 0), (1, monday + dt.timedelta(days=7), 1), (1, monday + dt.timedelta(days=14), 0)],
                                  "subject_id long, timestamp timestamp_ntz, is_anomaly int")
    got = [tuple(r)[2:] for r in operators.weekly_trend(readings, flags).orderBy("week_start").collect()]
    assert got == [(3, 2, [4, 5], [2 / 3, 1 / 3], 0.5, None, None, None, None),
                   (2, 2, [5], [1.0], 1.0, -1, 0, pytest.approx(2 / 3), 0.5),
                   (0, 0, [], [], 0.0, -2, -2, None, -1.0),
                   (1, 1, [5], [1.0], None, 1, 1, None, None)]


@pytest.mark.parametrize("block_lines", [128, 1 << 16])
def test_heartbeats(spark, block_lines):
    """A beat every 40 lines, once with a flat top, then silence and a beat every 50 lines."""
    beats = [*range(20, 1000, 40), *range(2000, 3000, 50)]
    high = {n: 1.0 for n in beats} | {21: 1.0, 1200: float("inf")}
    lines = spark.createDataFrame([(1, n, high.get(n, 0.0), 4 if n < 1500 else 5) for n in range(3000)],
                                  "subject_id long, line_no long, ecg_1 double, activity_label int")
    got = {r.activity_label: r for r in operators.heart_rates(lines, block_lines).collect()}
    assert {k: r.intervals for k, r in got.items()} == {4: 24, 5: 19}
    assert got[4].heart_rate == pytest.approx(75) and got[5].heart_rate == pytest.approx(60)
    scaled = operators.heart_rates(lines.withColumn("ecg_1", F.col("ecg_1") * 8), block_lines)
    assert sorted(scaled.collect()) == sorted(got.values())


def by_hand(anomalies: set, events: list, register: pd.DataFrame) -> dict:
    """The latest motion at or before each anomaly, found by looking at all of them."""
    fitted = {(h, s) for h, s in zip(register.home_id, register.sensor_id, strict=True) if isinstance(s, str)}
    living = {(h, int(p)) for h, p in zip(register.home_id, register.subject_id, strict=True) if pd.notna(p)}
    seen = {p: [(e.event_time, e.msg_offset, -h, e.sensor_id, e.room.strip().lower()) for e in events for h, s in fitted
                if s == e.sensor_id and (h, p) in living] for p in {p for _, p in living}}
    return {(p, when): max((m for m in seen[p] if m[0] <= when), default=None) for p, when in anomalies if p in seen}


def test_motion_at_the_same_time_and_later(spark):
    noon = dt.datetime(2024, 3, 4, 12)
    events = spark.createDataFrame([(1, "a", noon, " Hall ", True), (2, "b", noon, "Bath", True), (3, "a", noon + dt.timedelta(seconds=1), "Attic", True)],
                                   "msg_offset long, sensor_id string, event_time timestamp_ntz, room string, motion_detected boolean")
    register = spark.createDataFrame([(7, "a", 1), (7, "b", None), (8, "b", 1), (8, "b", 1)], "home_id long, sensor_id string, subject_id long")
    anomalies = spark.createDataFrame([(1, noon), (1, noon), (1, noon - dt.timedelta(days=1)), (1, noon + dt.timedelta(days=3)), (2, noon)],
                                      "subject_id long, timestamp timestamp_ntz")
    found = last_motions(anomalies, events.withColumn("event_time", F.col("event_time").cast("timestamp")), register).orderBy("timestamp").collect()
    assert [(r.home_id, r.room) for r in found] == [(None, None), (7, "bath"), (7, "attic")]
    assert found[2].minutes_since == pytest.approx(3 * 1440 - 1 / 60)
