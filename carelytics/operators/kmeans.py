"""K-means anomaly detection on scaled fact readings.

The model is an MLlib ``Pipeline`` (VectorAssembler -> StandardScaler
without centring -> KMeans).  Every reading of the smaller of two
clusters is flagged.  ``lloyd_from`` runs the same iterations from given
starting centroids with plain DataFrame aggregates, so the result is fully
determined by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.schemas import FACT_CHANNELS


def complete_readings(facts: DataFrame, channels: Sequence[str] = FACT_CHANNELS) -> DataFrame:
    cond = F.lit(True)
    for c in channels:
        cond = cond & F.col(c).isNotNull()
    return facts.where(cond)


def scaling_pipeline(channels: Sequence[str] = FACT_CHANNELS) -> list:
    return [VectorAssembler(inputCols=list(channels), outputCol="features", handleInvalid="keep"),
            StandardScaler(inputCol="features", outputCol="scaled_features",
                           withMean=False, withStd=True)]


def scale_features(facts: DataFrame, channels: Sequence[str] = FACT_CHANNELS) -> DataFrame:
    """Readings with all channels, as an array of channel / table-wide sample deviation.

    A channel with deviation 0 becomes 0.0 (the scaler's rule).
    """
    rows = complete_readings(facts, channels)
    model = Pipeline(stages=scaling_pipeline(channels)).fit(rows)
    return model.transform(rows).select(
        "subject_id", "timestamp", vector_to_array("scaled_features").alias("features"))


def fit_detector(rows: DataFrame, k: int = 2, seed: int = 42, max_iter: int = 20,
                 tol: float = 1e-4) -> tuple[PipelineModel, DataFrame]:
    """Fit the pipeline on complete readings; returns the model and the assignments.

    The caller keeps ``rows`` persisted while the fit and the assignments
    are used: the scaler, every k-means iteration and the flagging all read
    them.
    """
    stages = scaling_pipeline() + [KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol,
                                          featuresCol="scaled_features",
                                          predictionCol="prediction")]
    model = Pipeline(stages=stages).fit(rows)
    return model, model.transform(rows)


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))


def smallest_cluster(sizes: list[tuple[int, int]]) -> int | None:
    """Cluster id with the fewest readings (ties: lower id); None if one cluster holds all."""
    populated = [(n, cid) for cid, n in sizes if n > 0]
    if len(populated) < 2:
        return None
    return min(populated)[1]


def flag_cluster(assigned: DataFrame, anomalous: int | None) -> DataFrame:
    flag = (F.col("prediction") == F.lit(anomalous)) if anomalous is not None else F.lit(False)
    return assigned.select("subject_id", "timestamp", F.when(flag, 1).otherwise(0)
                           .cast("int").alias("is_anomaly"),
                           F.lit(None).cast("double").alias("anomaly_score"))


def _sq_distance(features: str, centre: Sequence[float]):
    return F.aggregate(
        F.zip_with(F.col(features), F.array(*[F.lit(float(v)) for v in centre]),
                   lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x)


def lloyd_from(points: DataFrame, centres: list[list[float]], max_iter: int = 20,
               tol: float = 1e-4, features: str = "features") -> tuple[list[list[float]], list[int], int]:
    """Lloyd iterations from fixed starting centroids.

    Each iteration assigns every point to its nearest centroid (ties to the
    lower id) and moves each centroid to the mean of its points; an empty
    cluster keeps its centroid.  Stops after an iteration in which no
    centroid moved more than ``tol`` or after ``max_iter`` iterations.
    Returns the centroids, the sizes of the last assignment and the number
    of iterations.  Only k x d numbers travel to the driver per iteration.
    """
    dims = len(centres[0])
    points = points.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = [0] * len(centres)
    iterations = 0
    try:
        for _ in range(max_iter):
            iterations += 1
            dist = [_sq_distance(features, c) for c in centres]
            best = F.lit(0)
            best_d = dist[0]
            for j in range(1, len(centres)):
                best = F.when(dist[j] < best_d, F.lit(j)).otherwise(best)
                best_d = F.least(best_d, dist[j])
            assigned = points.withColumn("_c", best)
            stats = assigned.groupBy("_c").agg(
                F.count(F.lit(1)).alias("n"),
                *[F.avg(F.col(features)[i]).alias(f"m{i}") for i in range(dims)]).collect()
            sizes = [0] * len(centres)
            moved = 0.0
            new = [list(c) for c in centres]
            for row in stats:
                j = row["_c"]
                sizes[j] = row["n"]
                new[j] = [row[f"m{i}"] for i in range(dims)]
                moved = max(moved, math.sqrt(sum((a - b) ** 2 for a, b in zip(new[j], centres[j]))))
            centres = new
            if moved <= tol:
                break
    finally:
        points.unpersist()
    return centres, sizes, iterations
