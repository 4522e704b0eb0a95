"""Hand-sized cases for the building blocks, checked against worked values."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelytics.functions.messages import decode_message
from carelytics.operators import cleaning, forest, kmeans, rolling, warehouse
from carelytics.sources import logs

X = [1.0, 2.0, 3.0, 4.0, 10.0]


def _series(spark, values, subject=1):
    rows = [(subject, i, float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "subject_id bigint, line_no bigint, x double")


def _col(df, name, order="line_no"):
    return [None if v is None else round(v, 6) for v in
            (r[name] for r in df.orderBy("subject_id", order).collect())]


def test_zscore_sample_and_population(spark):
    df = _series(spark, X)
    sample = cleaning.standardize(df, ["subject_id"], ["x"], ddof=1)
    pop = cleaning.standardize(df, ["subject_id"], ["x"], ddof=0)
    assert _col(sample, "x") == [-0.848528, -0.565685, -0.282843, 0.0, 1.697056]
    assert _col(pop, "x") == [-0.948683, -0.632456, -0.316228, 0.0, 1.897367]


def test_zscore_constant_and_single_row_give_zero(spark):
    df = _series(spark, [5.0, 5.0, 5.0]).unionByName(_series(spark, [7.0], subject=2))
    out = cleaning.standardize(df, ["subject_id"], ["x"], ddof=1)
    assert [r["x"] for r in out.collect()] == [0.0, 0.0, 0.0, 0.0]


def test_rolling_frames(spark):
    df = _series(spark, X)
    centred = rolling.rolling(df, ["subject_id"], ["line_no"], [("m", "mean", "x")], 1, 1)
    assert _col(centred, "m") == [1.5, 2.0, 3.0, 5.666667, 7.0]
    trailing = rolling.rolling(df, ["subject_id"], ["line_no"],
                               [("m", "mean", "x"), ("s", "std", "x"), ("mx", "max", "x")],
                               2, frame_count="n")
    full = trailing.withColumns({c: F.when(F.col("n") == 3, F.col(c)) for c in ("m", "s", "mx")})
    assert _col(full, "m") == [None, None, 2.0, 3.0, 5.666667]
    assert _col(full, "s") == [None, None, 1.0, 1.0, 3.785939]
    assert _col(full, "mx") == [None, None, 3.0, 4.0, 10.0]
    partial = rolling.rolling(df, ["subject_id"], ["line_no"],
                              [("m", "mean", "x"), ("s", "std", "x")], 3)
    assert _col(partial, "m") == [1.0, 1.5, 2.0, 2.5, 4.75]
    assert _col(partial, "s") == [None, 0.707107, 1.0, 1.290994, 3.593976]


@pytest.mark.parametrize("preceding,following", [(3, 2), (5, -1), (0, 4), (50, 50)])
def test_blocked_rolling_equals_plain_window(spark, preceding, following):
    # Made-up series: one hot subject with most rows, small ones, gaps in the order key.
    rng = np.random.default_rng(7)
    rows = [(1, int(t), float(v)) for t, v in zip(np.sort(rng.choice(10_000, 900, replace=False)),
                                                    rng.normal(size=900))]
    rows += [(s, t * 3, float(rng.normal())) for s in (2, 3, 4) for t in range(s * 5)]
    df = spark.createDataFrame(rows, "subject_id bigint, t bigint, x double")
    stats = [("m", "mean", "x"), ("s", "std", "x"), ("mx", "max", "x")]
    blocked = rolling.rolling(df, ["subject_id"], ["t"], stats, preceding, following,
                              frame_count="n", block_rows=128, keep_position="pos")
    plain = rolling.rolling(df, ["subject_id"], ["t"], stats, preceding, following,
                            frame_count="n", block_rows=None, keep_position="pos")
    a = blocked.orderBy("subject_id", "t").select(*plain.columns).toPandas()
    b = plain.orderBy("subject_id", "t").toPandas()
    assert len(a) == len(b) == len(rows)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9)


def test_scale_features_divides_without_centring(spark):
    rows = [(1, pd.Timestamp("2024-03-01") + pd.Timedelta(seconds=i), *([v] * 11))
            for i, v in enumerate(X)]
    cols = ["subject_id", "timestamp"] + kmeans.FACT_CHANNELS
    df = spark.createDataFrame(pd.DataFrame(rows, columns=cols)).withColumn(
        "timestamp", F.col("timestamp").cast("timestamp_ntz"))
    out = kmeans.scale_features(df).orderBy("timestamp").collect()
    assert [round(r["features"][0], 6) for r in out] == [0.282843, 0.565685, 0.848528,
                                                         1.131371, 2.828427]


def test_average_path_length_constants():
    c = forest.average_path_length([1, 2, 256])
    assert c[0] == 0 and c[1] == 1 and round(float(c[2]), 6) == 10.244771


def test_forest_identical_rows_flag_nothing(spark):
    rows = [(1, pd.Timestamp("2024-03-01") + pd.Timedelta(seconds=i), *([1.5] * 11))
            for i in range(300)]
    df = spark.createDataFrame(pd.DataFrame(rows, columns=["subject_id", "timestamp"]
                                            + kmeans.FACT_CHANNELS))
    nodes, psi = forest.fit_forest(df, num_trees=10)
    model = forest.ForestModel.from_nodes(nodes, psi)
    scores = model.raw_scores(np.full((5, 11), 1.5))
    assert np.allclose(scores, scores[0])
    assert psi == 256 and len(nodes) == 10


def test_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(3)
    normal = rng.normal(size=(990, 11))
    planted = rng.normal(loc=12.0, size=(10, 11))
    values = np.vstack([normal, planted])
    frame = pd.DataFrame(values, columns=kmeans.FACT_CHANNELS)
    frame.insert(0, "timestamp", pd.date_range("2024-03-01", periods=len(frame), freq="s"))
    frame.insert(0, "subject_id", 1)
    df = spark.createDataFrame(frame)
    nodes, psi = forest.fit_forest(df, num_trees=50, seed=42)
    model = forest.ForestModel.from_nodes(nodes, psi)
    raw = model.raw_scores(values)
    offset = float(np.percentile(raw, 10))
    flagged = raw - offset < 0
    assert flagged[-10:].sum() >= 9
    assert abs(flagged.mean() - 0.1) < 0.02
    # Same seed, same input: the same forest.
    again, _ = forest.fit_forest(df, num_trees=50, seed=42)
    pd.testing.assert_frame_equal(nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True),
                                  again.sort_values(["tree_id", "node_id"]).reset_index(drop=True))


def test_kmeans_flags_small_group(spark):
    rng = np.random.default_rng(5)
    values = np.vstack([rng.normal(size=(90, 11)), rng.normal(loc=40.0, size=(10, 11))])
    frame = pd.DataFrame(values, columns=kmeans.FACT_CHANNELS)
    frame.insert(0, "timestamp", pd.date_range("2024-03-01", periods=100, freq="s"))
    frame.insert(0, "subject_id", 1)
    df = spark.createDataFrame(frame)
    _, assigned = kmeans.fit_detector(kmeans.complete_readings(df))
    sizes = [(r["prediction"], r["count"]) for r in kmeans.cluster_sizes(assigned).collect()]
    flags = kmeans.flag_cluster(assigned, kmeans.smallest_cluster(sizes)).orderBy("timestamp")
    assert [r["is_anomaly"] for r in flags.collect()] == [0] * 90 + [1] * 10


def test_smallest_cluster_rules():
    assert kmeans.smallest_cluster([(0, 5), (1, 5)]) == 0
    assert kmeans.smallest_cluster([(0, 7), (1, 3)]) == 1
    assert kmeans.smallest_cluster([(0, 10)]) is None


def test_lloyd_matches_numpy(spark):
    rng = np.random.default_rng(11)
    pts = np.vstack([rng.normal(size=(40, 3)), rng.normal(loc=3.0, size=(25, 3))])
    df = spark.createDataFrame([(p.tolist(),) for p in pts], "features array<double>")
    centres, sizes, iters = kmeans.lloyd_from(df, [pts[0].tolist(), pts[-1].tolist()])
    c = np.array([pts[0], pts[-1]])
    for step in range(1, 21):
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = np.where(d[:, 1] < d[:, 0], 1, 0)
        new = np.array([pts[lab == j].mean(axis=0) if (lab == j).any() else c[j] for j in (0, 1)])
        moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if moved <= 1e-4:
            break
    assert iters == step
    assert sizes == [int((lab == 0).sum()), int((lab == 1).sum())]
    assert np.allclose(np.array(centres), c)


def test_category_hash_matches_python(spark):
    import hashlib

    df = spark.createDataFrame([(1, 0), (12, 345), (500001, 7)], "subject_id bigint, line_no bigint")
    got = {(r["subject_id"], r["line_no"]): r["activity_id"]
           for r in warehouse.assign_category(df, 42).collect()}
    for (s, n), v in got.items():
        h = int(hashlib.md5(f"42|{s}|{n}".encode()).hexdigest()[:16], 16)
        assert v == 1 + h % 12


def test_timestamps_follow_line_order(spark):
    df = spark.createDataFrame([(1, 10), (1, 3), (2, 5), (1, 7)], "subject_id bigint, line_no bigint")
    out = {(r["subject_id"], r["line_no"]): r["timestamp"]
           for r in warehouse.assign_timestamps(df).collect()}
    assert out[(1, 3)] == pd.Timestamp("2023-01-01 00:00:00")
    assert out[(1, 7)] == pd.Timestamp("2023-01-01 00:01:00")
    assert out[(1, 10)] == pd.Timestamp("2023-01-01 00:02:00")
    assert out[(2, 5)] == pd.Timestamp("2023-01-01 00:00:00")


def test_subject_and_output_names(spark):
    from carelytics.functions.paths import processed_name, subject_from_name

    # Made-up file names covering raw, processed and non-matching forms.
    names = ["rec_subject12.log", "rec_subject12_processed.csv", "processed_rec_subject12.csv",
             "subjectdir/other.log", "a/rec_Subject3.log", "x_subject_4.log", "landing/d/rec_subject5.log"]
    df = spark.createDataFrame([(n,) for n in names], "path string")
    out = {r["path"]: (r["s"], r["p"]) for r in df.select(
        "path", subject_from_name(F.col("path")).alias("s"),
        processed_name(F.col("path")).alias("p")).collect()}
    assert [out[n][0] for n in names] == [12, 12, 12, None, None, None, 5]
    assert out["landing/d/rec_subject5.log"][1] == "landing/d/processed_rec_subject5.csv"


def test_log_parsing_edge_cases(spark):
    # Made-up log lines for the test, several deliberately malformed.
    tail = " ".join(["1"] * 22)
    lines = [("a.log", 0, "1.5  2 NaN x\r"), ("a.log", 1, "\t1\t2e3 -4.0  "),
             ("a.log", 2, ""), ("a.log", 3, f"9 {tail} 6 junk"), ("a.log", 4, f"9 {tail} 6.0")]
    df = spark.createDataFrame(lines, "path string, line_no bigint, line string")
    single = {r["line_no"]: r for r in logs.parse_single_space(df).collect()}
    assert sorted(single) == [0, 1, 3, 4]
    assert single[0]["chest_acc_x"] == 1.5 and single[0]["chest_acc_y"] is None
    assert single[0]["chest_acc_z"] == 2.0 and math.isnan(single[0]["ecg_1"])
    assert single[1]["chest_acc_x"] is None and single[1]["chest_acc_y"] == -4.0
    assert single[3]["activity_label"] == 6 and single[4]["activity_label"] is None
    spaced = {r["line_no"]: r for r in logs.parse_whitespace(df).collect()}
    assert spaced[1]["chest_acc_x"] == 1.0 and spaced[1]["chest_acc_y"] == 2000.0
    assert spaced[0]["chest_acc_y"] == 2.0


def test_decode_message_rules():
    # Made-up messages for the test.
    assert decode_message("   ")["reason"] == "blank"
    assert decode_message('{"a": 1')["reason"] == "not_json"
    assert decode_message('{"a": 1} x')["reason"] == "not_json"
    assert decode_message("[]")["reason"] == "not_object"
    ok = decode_message(' {"sensor_id": "temp_1", "timestamp": "2024-03-01T00:00:00Z", '
                        '"room": 5, "data": {"temperature": NaN, "humidity": "50", '
                        '"motion_count": 3, "door_open": 1}, "battery": 9} ')
    assert ok["reason"] is None and ok["sensor_id"] == "temp_1" and ok["room"] is None
    assert ok["temperature"] == "nan" and ok["humidity"] is None
    assert ok["motion_count"] == 3 and ok["door_open"] is None
    assert ok["top_keys"] == ["sensor_id", "timestamp", "room", "data", "battery"]


def test_landed_text_files_keep_line_numbers(spark, scratch):
    import os

    from carelytics.sources.logs import read_landed_lines

    root = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(root, "day1"))
    # Made-up log files: numbered lines so every line knows its position.
    expected = {}
    for name, n in (("day1/rec_subject1.log", 5000), ("day1/rec_subject2.log", 7)):
        lines = [f"{i} {name}" for i in range(n)]
        with open(os.path.join(root, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected[name] = lines
    with open(os.path.join(root, "day1", "notes.txt"), "w") as fh:
        fh.write("not a log\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        rows = read_landed_lines(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = {}
    for r in rows:
        name = r["path"].split("landing/")[-1]
        got.setdefault(name, {})[r["line_no"]] = r["line"]
    assert set(got) == set(expected)
    for name, lines in expected.items():
        assert got[name] == dict(enumerate(lines))
    from carelytics.sources.logs import read_logs

    parsed = read_logs(spark, root, split="space").where("path LIKE '%subject2.log'")
    assert sorted(r["chest_acc_x"] for r in parsed.collect()) == [float(i) for i in range(7)]


def test_plans_spread_hot_subjects_and_avoid_row_udfs(spark, data_dir):
    import os

    from carelytics.plans import facts, recordings

    folder = os.path.join(data_dir, "sf0.01")
    for df in (facts.rolling_features_full(spark, folder), recordings.rolling_centered(spark, folder)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        windows = [line for line in plan.splitlines() if "Window [" in line]
        # The row frames run per (series, block); only small numbering windows remain.
        assert any("_block" in w for w in windows)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    report = facts.activity_features(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PartialAggregate" in report or "partial_" in report


def test_sql_binds_names_as_data(spark, data_dir):
    import os

    from carelytics.sources.sql import SENSOR_PERFORMANCE_BY_NAME, run_sql

    folder = os.path.join(data_dir, "sf0.01")
    tables = ["activity_facts", "activity_dim"]
    quoted = run_sql(spark, folder, SENSOR_PERFORMANCE_BY_NAME, {"activity_name": "Running' OR '1'='1"},
                     tables)
    assert quoted.count() == 0
    running = run_sql(spark, folder, SENSOR_PERFORMANCE_BY_NAME, {"activity_name": "Running"}, tables)
    assert running.count() > 0


def test_positions_of_a_long_sparse_series(spark):
    n = 2 * rolling.CHUNKS_PER_SPAN + 100
    minutes = spark.range(n).select(
        F.lit(1).alias("subject_id"), "id",
        F.timestamp_add("MINUTE", F.col("id"), F.lit("2023-01-01").cast("timestamp_ntz")).alias("timestamp"))
    placed = rolling.dense_positions(minutes.repartition(5), ["subject_id"], ["timestamp"])
    assert placed.count() == n
    assert placed.where("_pos <> id").count() == 0
