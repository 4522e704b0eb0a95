"""Vector and mixture jobs against brute force over small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelytics.llm import hard_negatives, source_mixture, vector_codes
from carelytics.llm.permutation import shuffled

VECTORS = "vec_id long, label int, embedding array<float>, vector string, anchor string, points string"


def made_up_vectors(n: int = 700, dims: int = 8) -> list[tuple]:
    """Vectors around a few centres, with copies and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, dims))
    rows = [(i, i % 6, (centres[i % 6] + rng.normal(scale=0.4, size=dims)).astype(np.float32).tolist()) for i in range(n)]
    rows += [(n + i, i % 4, rows[7][2]) for i in range(40)]
    rows += [(n + 50, None, rows[1][2]), (n + 51, 1, None), (n + 52, 1, [None, *rows[1][2][1:]]),
             (n + 53, 1, [float("nan"), *rows[1][2][1:]]), (n + 54, 1, [float("inf"), *rows[1][2][1:]]), (n + 55, 2, rows[2][2][:5])]
    return [(*row, "clash", "clash", None) for row in rows]


def usable_rows(rows: list[tuple], scale: int) -> list[tuple[int, int | None, np.ndarray]]:
    dims = max(len(v) for _, _, v, *_ in rows if v)
    return [(i, label, np.array([int(np.floor(scale * x)) for x in v] + [0] * (dims - len(v)))) for i, label, v, *_ in rows
            if v is not None and all(x is not None and np.isfinite(x) for x in v)]


def test_hard_negatives(spark):
    rows = made_up_vectors()
    kept = [row for row in usable_rows(rows, 256) if row[1] is not None]
    expected = []
    for anchor, label, vector in kept:
        if anchor % 10:
            continue
        scores = sorted((-int(v @ vector), i, other) for i, other, v in kept if i != anchor)
        for positive, i, _ in [x for x in scores if x[2] == label][:5]:
            found = [(-s, j) for s, j, other in scores if other != label and 80 * -positive <= 100 * -s <= 100 * -positive]
            expected += [(anchor, i, rank + 1, j, -positive, s) for rank, (s, j) in enumerate(found[:5])]
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    assert len(expected) > 200
    assert sorted(tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()) == sorted(expected)
    assert hard_negatives.hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(df, F.lit(False)).count() == 0


def test_bounds_leave_out_rows_but_no_results():
    """Among anchors that are close together, most rows are never scored."""
    rng = np.random.default_rng(1)
    anchors = 100 + rng.integers(0, 3, (50, 8)).astype(float)
    tree = hard_negatives.spanning_tree(np.arange(50), np.zeros(50, int), anchors)
    block = hard_negatives.Block(np.arange(2000), np.ones(2000, int), rng.integers(-200, 200, (2000, 8)).astype(float))
    low, high = np.full(50, 100_000), np.full(50, 200_000)
    scored = 0
    for i, rows, scores in hard_negatives.in_window(tree, block, False, low, high):
        scored += len(rows)
        exact = block.vectors @ tree.vectors[i]
        wanted = np.flatnonzero((exact >= low[i]) & (exact <= high[i]))
        assert set(wanted) <= set(rows) and (exact[rows] == scores).all()
    assert scored < 50 * 2000 / 3


def test_vector_codes(spark):
    rows = made_up_vectors()
    kept = sorted(usable_rows(rows, 1024), key=lambda row: row[0])
    points = np.stack([v for _, _, v in kept])
    code, error, books = [""] * len(kept), np.zeros(len(kept), int), []
    for part in np.split(points, 4, axis=1):
        book = part[:256].copy()
        for last in (False,) * 4 + (True,):
            distance = ((part[:, None] - book[None]) ** 2).sum(2)
            nearest = distance.argmin(1)
            if not last:
                book = np.stack([part[nearest == k].sum(0) // max(1, (nearest == k).sum()) if (nearest == k).any() else book[k] for k in range(256)])
        code, error = [c + f"{k:02x}" for c, k in zip(code, nearest, strict=True)], error + distance.min(1)
        books.append(book)
    df = spark.createDataFrame(rows, VECTORS).repartition(3)
    codes, got = vector_codes.compress_vectors(df)
    assert (got == np.stack(books)).all()
    assert sorted(((r.vec_id, r.label, r.code, r.error) for r in codes.collect()), key=str) == sorted(
        ((i, label, c, e) for (i, label, _), c, e in zip(kept, code, error.tolist(), strict=True)), key=str)
    assert vector_codes.compress_vectors(df.limit(0))[0].count() == 0
    assert [r.code for r in vector_codes.compress_vectors(df.where("vec_id = 3"))[0].collect()] == ["00000000"]


def test_most_entries_are_ruled_out_for_close_points():
    rng = np.random.default_rng(2)
    centres = rng.integers(-1000, 1000, (64, 4))
    points = (np.repeat(centres, 64, axis=0) + rng.integers(-5, 5, (4096, 4))).astype(float)
    points = points[vector_codes.tree_order(points, 32)]
    levels = vector_codes.bounds_by_level(len(points), 32)
    leaf, _ = vector_codes.candidates(points, levels, centres.astype(float))
    assert len(leaf) < 128 * 64 / 10
    nearest, single = vector_codes.assign(points, levels, centres.astype(float))
    assert single.mean() > 0.5
    assert (nearest == ((points[:, None] - centres[None]) ** 2).sum(2).argmin(1)).all()


SOURCES = {"a": 200, "b": 30, "c": 1, None: 20, "é": 60}


@pytest.fixture(scope="module")
def sourced(spark):
    rng = random.Random(4)
    rows = [(i, " \t".join(f"w{i}_{k}" for k in range(rng.choice([1, 3, 40, 300, 2500]))), source, "clash")
            for i, source in enumerate(s for s, n in SOURCES.items() for _ in range(n))]
    rows += [(900, None, "a", "clash"), (901, "", "b", "clash"), (902, None, "empty", "clash"), (None, None, None, "clash"), (None, None, None, "clash"), *[rows[5]] * 3]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, place string").repartition(4)


def targets_by_rounds(sizes: dict, weights: list[float]) -> dict:
    """Share out by weight again and again, fixing whoever is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in fixed]
        shares = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if shares[s] > 2 * sizes[s]]
        if not over:
            return fixed | shares
        for s in over:
            fixed[s] = 2 * sizes[s]
            left -= fixed[s]


def test_mixture(sourced):
    rows, docs = sourced
    planned, mix = source_mixture.mix_sources(docs, [3, 1, 2], block_words=64)
    planned = planned.collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted(((r.doc_id, r.size, r.source) for r in planned), key=str) == sorted(((i, size(t), s) for i, t, s, _ in rows), key=str)
    sizes: dict = defaultdict(int)
    for _, text, source, _ in rows:
        sizes[source] += size(text)
    targets = targets_by_rounds(sizes, [3, 1, 2])
    assert {r.source: r.source_size for r in planned} == sizes
    assert {r.source: r.target for r in planned} == pytest.approx(targets)

    pieces = source_mixture.with_texts(mix, docs).collect()
    number = {r.source_no: r.source for r in planned}
    taken: Counter = Counter()
    words: Counter = Counter()
    for r in pieces:
        taken[number[r.source_no]] += r.n_words
        assert r.text.split(" ") == [f"w{r.doc_id}_{k}" for k in range(r.first_word, r.first_word + r.n_words)]
        words.update((r.start, number[r.source_no], r.first_word + k) for k in range(r.n_words))
    assert max(words.values()) == 2
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 64
    # a shard's places are filled once each, and by sources in random order
    per_place = Counter()
    for r in pieces:
        per_place[r.shard, r.place] += r.n_words
    assert max(per_place.values()) == 64
    assert sorted(map(tuple, source_mixture.with_texts(source_mixture.mix_sources(docs.repartition(7), [3, 1, 2], 64)[1], docs).collect())) == sorted(map(tuple, pieces))
    assert source_mixture.mix_sources(docs.limit(0), [1])[1].count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_shuffled_is_a_permutation(spark, size):
    orders = {tuple(r[0] for r in spark.range(size).select(shuffled(F.col("id"), F.lit(size).cast("long"), lambda *x: F.xxhash64(F.lit(key), *x))).collect())
              for key in ("x", "y", "z")}
    assert all(sorted(order) == list(range(size)) for order in orders)
    assert len(orders) == 3 or size < 10
