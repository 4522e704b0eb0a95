"""The shared fact table, files from elsewhere and exports."""

from __future__ import annotations

import collections
import csv
import datetime as dt
import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carelytics.functions.times import parse_instant, parse_local_time
from carelytics.plans import exchange, warehouse
from carelytics.schemas import FACT_CHANNELS, FACT_COLUMNS
from compare import diff


def same(a, b) -> bool:
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_jobs_share_one_fact_table(spark, data_dir, scratch):
    folder, target = os.path.join(data_dir, "odd"), os.path.join(scratch, "shared", "facts")
    stored = lambda: warehouse.stored_facts(spark, target)
    os.makedirs(target)  # left by a first run that was stopped
    added = warehouse.load_activity_facts(spark, folder, target)
    old = spark.read.parquet(os.path.join(folder, "activity_facts.parquet"))
    assert added.count() > 0 and same(stored(), old.select(*FACT_COLUMNS).union(added))
    files = exchange.load_processed_files(spark, folder, target)
    assert stored().count() == old.count() + added.count() + files.count()
    assert sorted(r.rows_appended for r in spark.read.parquet(f"{target}_loads").collect()) == sorted([added.count(), files.count()])
    subjects = added.select("subject_id").distinct()
    expected = old.select(*FACT_COLUMNS).union(files).join(subjects, "subject_id", "left_anti").select(*FACT_COLUMNS).union(added).cache()
    assert expected.count() > added.count()
    for _ in range(2):
        assert same(warehouse.reload_subject_facts(spark, folder, target), expected)
    left = warehouse.dedupe_activity_facts(spark, folder, target)
    assert left.count() == expected.select("subject_id", "timestamp").distinct().count()
    assert left.exceptAll(expected).count() == 0
    assert dict(left.dtypes)["subject_id"] == "bigint"


def facts_by_hand(lines: pd.DataFrame) -> tuple[list[tuple], set]:
    """Fact rows and rejected lines, read with Python's own CSV reader."""
    rows, rejected = [], set()
    for path, file in lines.groupby("path"):
        name = path.split("/")[-1]
        subject = re.search("subject([0-9]+)", name)
        if not subject or not (re.fullmatch(r"processed_.*\.csv|.*_processed\.csv", name)):
            continue
        texts = {n: next(csv.reader([re.sub("\r$", "", t)]), []) for n, t in zip(file.line_no, file.line, strict=True)}
        header = texts.pop(0)
        for n, fields in texts.items():
            got = {}
            for key, value in zip(header, fields, strict=False):
                got.setdefault(key, value)
            when = dt.datetime(2023, 1, 1) + dt.timedelta(minutes=int(n) - 1)
            if "timestamp" in header:
                text = got.get("timestamp", "")
                try:
                    when = dt.datetime.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?", text) else None
                except ValueError:
                    when = None
            label = got.get("activity_label", "")
            if when is None or not re.fullmatch("[+-]?[0-9]+", label):
                rejected.add((path, n))
                continue
            number = lambda t: float(t) if t == "NaN" or re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", t or "") else None
            rows.append((when, int(label), *[number(got.get(c)) for c in FACT_CHANNELS], int(subject[1])))
    return rows, rejected


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_processed_files(spark, data_dir, scratch, name):
    lines = pd.read_parquet(os.path.join(data_dir, name, "processed_lines.parquet"))
    expected, rejected = facts_by_hand(lines)
    target = os.path.join(scratch, "files", name)
    got = exchange.load_processed_files(spark, os.path.join(data_dir, name), target)
    assert got.columns == FACT_COLUMNS
    assert expected and sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))
    assert {(r.path, r.line_no) for r in spark.read.parquet(f"{target}_rejects").collect()} == rejected


def test_order_of_columns_changes_nothing(spark):
    # an invented file, once as it is and once with its columns turned round
    header = ["activity_label", "ecg_1", "site_note", "arm_acc_z", "timestamp"]
    rows = [["3", "1.5e-3", "a, b", "NaN", "2024-02-29"], ["4", "", 'say ""x""', "-2", "2024-03-01T10:00:00.1234567"], ["x", "1", "", "1", "2024-03-01"],
            ["5", "Infinity", "", "7", "2024-02-30"], ["5", "0.1", "", "7", "2024-03-01 10:00:00Z"]]
    quote = lambda x: f'"{x}"' if "," in x or '"' in x else x
    text = lambda cells: ",".join(map(quote, cells)) + "\r"
    lines = [("in/processed_rec_subject7.csv", i, text(r)) for i, r in enumerate([header, *rows])]
    turned = [("in/processed_rec_subject7.csv", i, text(r[::-1])) for i, r in enumerate([header, *rows])]
    both = [exchange.facts_from_files(spark.createDataFrame(x, "path string, line_no long, line string")).drop("line") for x in (lines, turned)]
    assert same(*both)
    kept = both[0].where("not rejected").orderBy("line_no").collect()
    assert [(r.activity_id, r.ecg_1, str(r.arm_acc_z), r.timestamp) for r in kept] == [
        (3, 0.0015, "nan", dt.datetime(2024, 2, 29)), (4, None, "-2.0", dt.datetime(2024, 3, 1, 10, 0, 0, 123456))]


def test_times(spark):
    texts = {"2024-02-29": "2024-02-29 00:00:00", "2024-03-01T10:00:00Z": "2024-03-01 10:00:00", "2024-03-01 11:00:00.5+01:00": "2024-03-01 10:00:00.5",
             "2024-03-01T10:00:00.1234567": "2024-03-01 10:00:00.123456", "2024-02-30": None, " 2024-03-01": None, "2024-03-01T10:00": None,
             "2024-03-01Z": None, "2024-03-01T25:00:00": None, "": None, "now": None, "2024-03-01T10:00:00Z\n": None, "2024-3-1": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_instant(F.col("t")).cast("string").alias("utc"), parse_local_time(F.col("t")).cast("string").alias("local")).collect()
    assert {r.t: r.utc for r in rows} == texts
    assert {r.t for r in rows if r.utc and not r.local} == {"2024-03-01T10:00:00Z", "2024-03-01 11:00:00.5+01:00"}


def test_timestamp_texts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {r.text: (r.uses, r.parsed) for r in exchange.parse_timestamp(spark, folder).collect()}
    lines = pd.read_parquet(os.path.join(folder, "processed_lines.parquet"))
    uses: collections.Counter = collections.Counter()
    for path, file in lines.groupby("path"):
        if re.search(r"(^|/)(processed_[^/]*subject\d[^/]*\.csv|[^/]*subject\d[^/]*_processed\.csv)$", path):
            cells = {n: next(csv.reader([re.sub("\r$", "", t)]), []) for n, t in zip(file.line_no, file.line, strict=True)}
            if "timestamp" in cells[0]:
                at = cells[0].index("timestamp")
                uses.update(c[at] for n, c in cells.items() if n and len(c) > at)
    messages = pd.read_parquet(os.path.join(folder, "smart_home_messages.parquet"))
    for text in messages.value:
        try:
            value = json.loads(text.strip())
        except ValueError:
            continue
        if isinstance(value, dict) and isinstance(value.get("timestamp"), str):
            uses[value["timestamp"]] += 1
    assert {t: n for t, (n, _) in got.items()} == uses and len(uses) > 100
    for text, (_, parsed) in got.items():
        try:
            when = dt.datetime.fromisoformat(text)
        except ValueError:
            assert parsed is None
        else:
            assert parsed == (when.astimezone(dt.timezone.utc).replace(tzinfo=None) if when.tzinfo else when)


@pytest.mark.parametrize("kind", ["csv", "parquet"])
def test_exports_lose_nothing(spark, data_dir, scratch, kind):
    folder = os.path.join(data_dir, "odd")
    problem = diff(exchange.export_warehouse(spark, folder, kind), exchange.EXPORT_WAREHOUSE_SQL, folder)
    assert problem is None, problem
    texts = [None, "", " ", " a ", 'say "x"', "a,b", "a\nb", "a\r\nb", "\r", '"', '""', "\\", '\\"', "#x", "µT °", "null", "NaN", "\t", "'"]
    numbers = [None, float("nan"), float("inf"), float("-inf"), 0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0]
    when = dt.datetime(2024, 3, 1, 10, 0, 0, 1)
    rows = [(t, numbers[i % 8], when if i % 3 else None, when, t) for i, t in enumerate(texts)] * 2
    odd = spark.createDataFrame(rows, "a string, x double, n timestamp_ntz, z timestamp, b string")
    back = exchange.export_table(odd, os.path.join(scratch, "export", kind), kind)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, odd.collect()))
    assert back.schema == odd.schema
