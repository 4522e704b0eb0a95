"""Activities recognised from the channels, for people that the model hasn't seen."""

from __future__ import annotations

import collections
import math
import os

import numpy as np
import pytest

from carelytics.operators import recognition as operators
from carelytics.plans import recognition
from carelytics.plans.recordings import labelled_complete
from carelytics.schemas import CHANNELS, LABEL
from carelytics.session import compute_once

SCHEMA = "subject_id long, line_no long, " + ", ".join(f"{c} float" for c in CHANNELS) + f", {LABEL} int"


def made_up_lines() -> list[tuple]:
    """Four people; each activity moves every channel by its label."""
    rng = np.random.default_rng(5)
    rows = []
    for subject in range(4):
        for line in range(60):
            label = 1 + line % 3
            values = [float(np.float32(x)) for x in rng.normal(label, 1.5, len(CHANNELS))]
            if line == 7:
                values[0] = math.inf
            rows.append((subject, line, *values, label))
    return rows


def predicted(spark, rows: list[tuple]) -> dict:
    lines = spark.createDataFrame(rows, SCHEMA)
    models = operators.fit(operators.sums_of_others(operators.activity_sums(lines)), "subject_id")
    return {(r.subject_id, r.line_no): r.predicted_label for r in operators.recognise(lines, models, "subject_id").collect()}


def by_hand(rows: list[tuple], subject: int, values: list[float]) -> int:
    """The likeliest label by the rows of all other people."""
    others = [(np.array(r[2:-1]), r[-1]) for r in rows if r[0] != subject]
    finite = lambda xs: np.where(np.isfinite(xs), xs, np.nan)
    least = 0.01 * np.nanvar(finite(np.array([x for x, _ in others])), axis=0) + 1e-9
    scores = {}
    for label in sorted({y for _, y in others}):
        xs = finite(np.array([x for x, y in others if y == label]))
        spread = np.nanvar(xs, axis=0) + least
        scores[label] = math.log(len(xs)) - np.nansum((finite(np.array(values)) - np.nanmean(xs, axis=0)) ** 2 / spread + np.where(np.isfinite(values), np.log(spread), 0)) / 2
    return max(scores, key=scores.get)


def test_people_are_recognised_by_others(spark):
    rows = made_up_lines()
    got = predicted(spark, rows)
    assert got == {(r[0], r[1]): by_hand(rows, r[0], list(r[2:-1])) for r in rows}
    assert sum(got[r[0], r[1]] == r[-1] for r in rows) > 0.9 * len(rows)
    relabelled = [(*r[:-1], 9) if r[0] == 2 else r for r in rows]
    after = predicted(spark, relabelled)
    assert all(after[k] == got[k] for k in got if k[0] == 2)


def test_a_single_person_is_not_recognised(spark):
    assert set(predicted(spark, [r for r in made_up_lines() if r[0] == 1]).values()) == {None}


def test_activities_compared_in_portions(spark, monkeypatch):
    rows = made_up_lines()
    at_once = predicted(spark, rows)
    monkeypatch.setattr(operators, "AT_ONCE", 2)
    assert predicted(spark, rows) == at_once


def test_likelihoods_are_not_interpreted(spark):
    lines = spark.createDataFrame(made_up_lines(), SCHEMA)
    models = compute_once(operators.fit(operators.sums_of_others(operators.activity_sums(lines)), "subject_id"))
    plan = operators.recognise(lines, models, "subject_id").select("predicted_label")._jdf.queryExecution().optimizedPlan().toString()
    assert "zip_with(" not in plan and "aggregate(" not in plan


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_recordings(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    got = recognition.recognise_activities(spark, folder).collect()
    lines = labelled_complete(spark, folder).select("subject_id", "line_no", LABEL).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(tuple(r) for r in lines)
    assert all(r.predicted_label is not None for r in got)
    most_frequent = max(collections.Counter(r[LABEL] for r in got).values())
    assert sum(r[LABEL] == r.predicted_label for r in got) > most_frequent
    unlabelled = recognition.recognise_unlabelled(spark, folder, folder)
    assert unlabelled.count() > 0 and unlabelled.where("predicted_label IS NULL").count() == 0
