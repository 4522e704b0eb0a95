"""A distributed isolation forest (Liu, Ting and Zhou, ICDM 2008).

Fitting:

1. A pool of at most ``num_trees * max_samples`` readings is drawn as the
   rows with the smallest hash of (seed, reading key), a top-k that every
   task computes with a bounded heap.  The draw does not depend on
   partitioning or row order.
2. Each tree takes its ``psi = min(max_samples, n)`` readings from the pool
   by a per-tree hash, and the trees grow in parallel, one group per tree
   (``groupBy('tree_id').applyInPandas``), seeded from (seed, tree id).
3. A tree has at most ``2 ** (ceil(log2 psi) + 1) - 1`` nodes, so the
   forest (100 trees: at most 51,100 nodes) is small and bounded; it is
   broadcast for scoring and saved as a table.

Scoring runs in Arrow batches with NumPy: every row walks all trees
together, one level per step.  The score is ``raw - offset`` with
``raw = -2 ** (-mean path length / c(psi))`` and the offset the 10th
percentile of the training scores, so negative means anomalous.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelytics.schemas import FACT_CHANNELS

EULER_GAMMA = 0.5772156649
# Ranks of the sketch that brackets the offset are right to one in so many.
OFFSET_ACCURACY = 10_000

NODE_SCHEMA = T.StructType([
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("depth", T.IntegerType()),
])


def average_path_length(m):
    """c(m): average path length of an unsuccessful search in a binary search tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


def grow_tree(x: np.ndarray, tree_id: int, seed: int, max_depth: int) -> list[tuple]:
    """Grow one isolation tree on the rows of ``x``; returns node rows."""
    rng = np.random.default_rng([seed, tree_id])
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        nodes.append([tree_id, node_id, -1, 0.0, -1, -1, int(len(idx)), depth])
        if depth >= max_depth or len(idx) <= 1:
            return node_id
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            return node_id
        feature = int(candidates[rng.integers(len(candidates))])
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        go_left = sub[:, feature] < threshold
        left = build(idx[go_left], depth + 1)
        right = build(idx[~go_left], depth + 1)
        nodes[node_id][2:6] = [feature, threshold, left, right]
        return node_id

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


@dataclass
class ForestModel:
    """Fitted forest: node arrays of shape (trees, nodes), psi and the score offset."""
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    depth: np.ndarray
    psi: int
    offset: float = 0.0
    columns: tuple[str, ...] = tuple(FACT_CHANNELS)
    node_table: pd.DataFrame | None = None

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, psi: int, offset: float = 0.0,
                   columns: Sequence[str] = FACT_CHANNELS) -> "ForestModel":
        trees = sorted(nodes["tree_id"].unique())
        width = int(nodes["node_id"].max()) + 1
        arrays = {k: np.full((len(trees), width), -1 if k != "threshold" else 0.0,
                             dtype=float if k == "threshold" else np.int64)
                  for k in ("feature", "threshold", "left", "right", "size", "depth")}
        pos = {t: i for i, t in enumerate(trees)}
        rows = nodes["tree_id"].map(pos).to_numpy()
        cols = nodes["node_id"].to_numpy()
        for k in arrays:
            arrays[k][rows, cols] = nodes[k].to_numpy()
        return cls(psi=psi, offset=offset, columns=tuple(columns), node_table=nodes, **arrays)

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        """-2 ** (-mean path length / c(psi)) for each row of ``x``."""
        n_trees = self.feature.shape[0]
        tree_rows = np.arange(n_trees)[:, None]
        node = np.zeros((n_trees, len(x)), dtype=np.int64)
        for _ in range(int(self.depth.max()) + 1):
            feat = self.feature[tree_rows, node]
            inner = feat >= 0
            if not inner.any():
                break
            values = x[np.arange(len(x))[None, :], np.where(inner, feat, 0)]
            goes_left = values < self.threshold[tree_rows, node]
            step = np.where(goes_left, self.left[tree_rows, node], self.right[tree_rows, node])
            node = np.where(inner, step, node)
        path = self.depth[tree_rows, node] + average_path_length(self.size[tree_rows, node])
        norm = float(average_path_length(np.array([self.psi]))[0]) or 1.0
        # added up tree by tree, so that a reading's score doesn't depend on its batch
        total = np.zeros(len(x))
        for tree in path:
            total += tree
        return -np.power(2.0, -total / len(path) / norm)


def tree_samples(rows: DataFrame, keys: Sequence[str], num_trees: int, size: int, share: float, seed: int) -> DataFrame:
    """For each ``tree_id`` the ``size`` rows of the whole table with the smallest hashes.

    ``share`` is a part of the rows that surely holds them.  Every row finds out
    by itself which trees may take it, and every partition keeps the best few
    for each tree, so nothing is sorted as a whole.
    """
    draw = lambda tree: F.xxhash64(F.lit(seed), tree, *keys)
    limit = int(-(2**63) + share * (2**64 - 2**12)) if share < 1 else 2**63 - 1
    trees = F.filter(F.sequence(F.lit(0), F.lit(num_trees - 1)), lambda tree: draw(tree) <= F.lit(limit).cast("long"))
    drawn = rows.withColumn("tree_id", F.explode(trees)).withColumn("_draw", draw(F.col("tree_id")))
    pick = Window.partitionBy("tree_id").orderBy("_draw", *keys)
    return drawn.withColumn("_rank", F.row_number().over(pick)).where(F.col("_rank") <= size)


def fit_forest(rows: DataFrame, keys: Sequence[str] = ("subject_id", "timestamp"),
               columns: Sequence[str] = FACT_CHANNELS, num_trees: int = 100,
               max_samples: int = 256, seed: int = 42) -> tuple[pd.DataFrame, int]:
    """Grow the trees; returns the node table (bounded by trees x nodes per tree) and psi."""
    n = rows.count()
    psi = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    cols = list(columns)

    def grow(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_rank")
        tree_id = int(group["tree_id"].iloc[0])
        nodes = grow_tree(group[cols].to_numpy(dtype=float), tree_id, seed, max_depth)
        return pd.DataFrame(nodes, columns=[f.name for f in NODE_SCHEMA.fields])

    feats = rows.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    # about twice as many rows as a tree needs, so that none goes short
    samples = tree_samples(feats, keys, num_trees, psi, min(1.0, 2 * psi / max(1, n)), seed)
    return samples.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA).toPandas(), psi


def score_column(spark: SparkSession, model: ForestModel):
    """A vectorised UDF giving the raw score of the model's columns."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def raw_score(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
        return pd.Series(shared.value.raw_scores(x))

    return raw_score(*[F.col(c).cast("double") for c in model.columns])


def score_offset(scored: DataFrame, raw: str = "_raw", contamination: float = 0.1) -> float:
    """Linearly interpolated ``contamination`` quantile of the training scores."""
    # a sketch brackets the two ranks, and only scores inside are compared exactly
    around = [max(0.0, contamination - 2 / OFFSET_ACCURACY), min(1.0, contamination + 2 / OFFSET_ACCURACY)]
    low, high = scored.agg(F.percentile_approx(raw, around, OFFSET_ACCURACY)).first()[0]
    n, below, inside = scored.agg(F.count(raw), F.count_if(F.col(raw) < low),
                                  F.count_if(F.col(raw).between(low, high))).first()
    rank = contamination * (n - 1) - below
    if not 0 <= rank <= inside - 1:  # few scores: the next one lies outside the bracket
        return float(scored.agg(F.percentile(raw, contamination)).first()[0])
    share = rank / (inside - 1) if inside > 1 else 0.0
    return float(scored.where(F.col(raw).between(low, high)).agg(F.percentile(raw, share)).first()[0])


def apply_model(df: DataFrame, model: ForestModel, raw_col: str | None = None) -> DataFrame:
    """Add anomaly_score (raw - offset) and is_anomaly (score below 0)."""
    spark = df.sparkSession
    raw = F.col(raw_col) if raw_col else score_column(spark, model)
    score = raw - F.lit(model.offset)
    return (df.withColumn("anomaly_score", score)
            .withColumn("is_anomaly", (F.col("anomaly_score") < 0).cast("int")))
