"""Whole jobs over the test tables, compared with reference SQL or brute force."""

from __future__ import annotations

import collections
import json
import os

import pandas as pd
import pytest

from carelytics.plans import detection, facts, logs, monitoring, recordings, warehouse
from compare import diff

WITH_SQL = [
    (facts.activity_features, facts.ACTIVITY_FEATURES_SQL),
    (facts.activity_patterns, facts.ACTIVITY_PATTERNS_SQL),
    (facts.sensor_performance, facts.SENSOR_PERFORMANCE_SQL),
    (facts.facts_with_subjects, facts.FACTS_WITH_SUBJECTS_SQL),
    (facts.subject_activity_summary, facts.SUBJECT_ACTIVITY_SUMMARY_SQL),
    (facts.slice_by_sensor, facts.SLICE_BY_SENSOR_SQL),
    (facts.slice_by_subject_attributes, facts.SLICE_BY_SUBJECT_ATTRIBUTES_SQL),
    (facts.sensor_timeseries, facts.SENSOR_TIMESERIES_SQL),
    (facts.daily_activity, facts.DAILY_ACTIVITY_SQL),
    (facts.recording_sessions, facts.RECORDING_SESSIONS_SQL),
    (facts.rolling_features_full, facts.ROLLING_FEATURES_FULL_SQL),
    (facts.rolling_features_partial, facts.ROLLING_FEATURES_PARTIAL_SQL),
    (facts.facts_preview, facts.FACTS_PREVIEW_SQL),
    (facts.activity_id_lookup, facts.ACTIVITY_ID_LOOKUP_SQL),
    (monitoring.anomaly_rate_by_activity, monitoring.ANOMALY_RATE_BY_ACTIVITY_SQL),
    (monitoring.threshold_alerts, monitoring.THRESHOLD_ALERTS_SQL),
    (monitoring.activity_drop_alerts, monitoring.ACTIVITY_DROP_ALERTS_SQL),
    (monitoring.subject_daily_dashboard, monitoring.SUBJECT_DAILY_DASHBOARD_SQL),
    (monitoring.stakeholder_view, monitoring.STAKEHOLDER_VIEW_SQL),
    (monitoring.caregiver_alert_feed, monitoring.CAREGIVER_ALERT_FEED_SQL),
    (recordings.filter_labelled_complete, recordings.LABELLED_COMPLETE_SQL),
    (recordings.profile_columns, recordings.PROFILE_COLUMNS_SQL),
    (recordings.recording_quality_report, recordings.RECORDING_QUALITY_REPORT_SQL),
    (recordings.column_moments, recordings.COLUMN_MOMENTS_SQL),
    (recordings.zscore_sample, recordings.ZSCORE_SAMPLE_SQL),
    (recordings.rolling_centered, recordings.ROLLING_CENTERED_SQL),
    (recordings.clean_recordings, recordings.CLEAN_RECORDINGS_SQL),
    (recordings.assign_category, recordings.ASSIGN_CATEGORY_SQL),
    (logs.scan_delimited_log, logs.SCAN_DELIMITED_LOG_SQL),
    (logs.scan_whitespace_log, logs.SCAN_WHITESPACE_LOG_SQL),
    (logs.scan_by_suffix, logs.SCAN_BY_SUFFIX_SQL),
    (logs.preprocess_logs, logs.PREPROCESS_LOGS_SQL),
    (warehouse.load_activity_facts, warehouse.LOAD_ACTIVITY_FACTS_SQL),
    (warehouse.reload_subject_facts, warehouse.RELOAD_SUBJECT_FACTS_SQL),
    (warehouse.load_dimensions, warehouse.LOAD_DIMENSIONS_SQL),
    (detection.scale_features, detection.SCALE_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_odd_tables_match_sql(spark, data_dir, job, sql):
    folder = os.path.join(data_dir, "odd")
    problem = diff(job(spark, folder), sql, folder)
    assert problem is None, problem


def _messages(data_dir, name="odd"):
    return pd.read_parquet(os.path.join(data_dir, name, "smart_home_messages.parquet"))


def _brute_decode(text):
    s = (text or "").strip()
    if not s:
        return "blank", None
    try:
        value = json.loads(s)
    except ValueError:
        return "not_json", None
    return (None, value) if isinstance(value, dict) else ("not_object", None)


def test_infinite_numbers_survive_encoding(spark):
    from carelytics.operators import home as ops

    # invented messages
    values = ['{"data": {"temperature": %s, "device": "Infinity"}}' % x for x in ("Infinity", "-Infinity", "NaN", "1.5")]
    decoded = ops.decode(spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "msg_offset long, received_at long, value string"))
    again = ops.decode(ops.encode(decoded).selectExpr("msg_offset", "0 AS received_at", "CAST(value AS STRING) AS value"))
    assert [(str(r.temperature), r.device) for r in again.orderBy("msg_offset").collect()] == [
        (x, "Infinity") for x in ("inf", "-inf", "nan", "1.5")]


def test_channel_quantiles_within_rank_error(spark, data_dir):
    import numpy as np

    folder = os.path.join(data_dir, "sf0.01")
    facts_pd = pd.read_parquet(os.path.join(folder, "activity_facts.parquet")) \
        .drop_duplicates(["subject_id", "timestamp"])
    for row in facts.channel_quantiles_approx(spark, folder).collect():
        values = np.sort(facts_pd[row["channel"]].dropna().to_numpy())
        n = len(values)
        assert row["n"] == n
        previous = -np.inf
        for q, name in ((0.01, "p01"), (0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = row[name]
            assert v in set(values) and v >= previous
            low = np.searchsorted(values, v, side="left") + 1
            high = np.searchsorted(values, v, side="right")
            assert low - 0.01 * n <= q * n <= high + 0.01 * n
            previous = v


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = recordings.rolling_trailing(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = recordings.rolling_trailing(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    key = lambda r: (r["subject_id"], r["line_no"])
    assert len(few) == len(many)
    for a, b in zip(sorted(few, key=key), sorted(many, key=key)):
        assert key(a) == key(b) and a["activity_label"] == b["activity_label"]
        for c in ("chest_acc_x_mean", "chest_acc_y_std", "ankle_gyro_z_max"):
            assert (a[c] is None and b[c] is None) or abs(a[c] - b[c]) <= 1e-9 * max(1.0, abs(a[c]))
