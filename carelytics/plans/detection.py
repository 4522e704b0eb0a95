"""Anomaly detection jobs: k-means and isolation forest over the fact table.

Both jobs overwrite the ``activity_anomalies`` table (subject_id,
timestamp, is_anomaly, anomaly_score) and keep their fitted models under
``<warehouse>/models`` so that streams can be scored later.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.operators import forest, kmeans
from carelytics.plans.warehouse import new_batch
from carelytics.schemas import ANOMALY_TABLE, FACT_CHANNELS
from carelytics.session import model_location, path_exists, table_path
from carelytics.sources.tables import distinct_facts, read_facts, read_table

ANOMALY_COLUMNS = ["subject_id", "timestamp", "is_anomaly", "anomaly_score"]


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fact channels as a vector divided by table-wide sample deviations, not centred."""
    return kmeans.scale_features(read_facts(spark, folder))


def kmeans_given_centroids(spark: SparkSession, folder: str, max_iter: int = 20,
                           tol: float = 1e-4) -> DataFrame:
    """Two-cluster Lloyd iterations started from the first and last reading's features."""
    points = scale_features(spark, folder)
    ends = points.agg(F.min_by("features", F.struct("subject_id", "timestamp")).alias("first"),
                      F.max_by("features", F.struct("subject_id", "timestamp")).alias("last")).first()
    if ends["first"] is None:
        return spark.createDataFrame([], "cluster_id int, size bigint, centroid array<double>, "
                                         "iterations int")
    centres, sizes, iterations = kmeans.lloyd_from(
        points, [list(ends["first"]), list(ends["last"])], max_iter, tol)
    rows = [(j, int(sizes[j]), [float(v) for v in centres[j]], iterations)
            for j in range(len(centres))]
    return spark.createDataFrame(rows, "cluster_id int, size bigint, centroid array<double>, "
                                       "iterations int")


def kmeans_anomaly_detection(spark: SparkSession, folder: str, output: str | None = None,
                             model_dir: str | None = None) -> DataFrame:
    """Whole k-means job: fit, flag the smaller cluster, store flags and model.

    Cluster sizes and the anomalous cluster id are saved next to the
    fitted pipeline in ``<model_dir>/clusters``.
    """
    out = output or table_path(spark, ANOMALY_TABLE)
    models = model_dir or model_location(spark, "kmeans", f"{folder}/activity_facts.parquet")
    rows = kmeans.complete_readings(read_facts(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, assigned = kmeans.fit_detector(rows)
        sizes = [(r["prediction"], r["count"]) for r in kmeans.cluster_sizes(assigned).collect()]
        anomalous = kmeans.smallest_cluster(sizes)
        model.write().overwrite().save(f"{models}/pipeline")
        spark.createDataFrame([(int(c), int(n), anomalous is not None and int(c) == anomalous)
                               for c, n in sizes],
                              "cluster_id int, size bigint, anomalous boolean") \
            .write.mode("overwrite").parquet(f"{models}/clusters")
        kmeans.flag_cluster(assigned, anomalous).write.mode("overwrite").parquet(out)
    finally:
        rows.unpersist()
    return spark.read.parquet(out).select(*ANOMALY_COLUMNS)


def load_kmeans(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, int | None]:
    model = PipelineModel.load(f"{model_dir}/pipeline")
    flagged = spark.read.parquet(f"{model_dir}/clusters").where("anomalous").collect()
    return model, (flagged[0]["cluster_id"] if flagged else None)


def fit_and_score_forest(spark: SparkSession, facts: DataFrame, staging: str, seed: int = 42,
                         num_trees: int = 100, max_samples: int = 256,
                         contamination: float = 0.1) -> tuple[forest.ForestModel, DataFrame]:
    """Fit the forest on complete readings, score them and fix the offset.

    Raw scores are written once to ``staging`` (a lineage cut on shared
    storage); the offset and the final scores are read from there.
    """
    rows = kmeans.complete_readings(facts).select(
        "subject_id", "timestamp", *[F.col(c).cast("double").alias(c) for c in FACT_CHANNELS])
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The node table is bounded by trees x (2 ** (depth + 1) - 1) rows.
        node_table, psi = forest.fit_forest(rows, num_trees=num_trees,
                                            max_samples=max_samples, seed=seed)
        model = forest.ForestModel.from_nodes(node_table, psi)
        rows.withColumn("_raw", forest.score_column(spark, model)) \
            .select("subject_id", "timestamp", "_raw").write.mode("overwrite").parquet(staging)
    finally:
        rows.unpersist()
    scored = spark.read.parquet(staging)
    model.offset = forest.score_offset(scored, "_raw", contamination) if psi > 0 else 0.0
    model.node_table = node_table
    return model, forest.apply_model(scored, model, raw_col="_raw")


def save_forest(spark: SparkSession, model: forest.ForestModel, path: str) -> None:
    """Store the node table and (psi, offset, columns) as two small tables."""
    spark.createDataFrame(model.node_table, forest.NODE_SCHEMA) \
        .write.mode("overwrite").parquet(f"{path}/nodes")
    spark.createDataFrame([(model.psi, float(model.offset), list(model.columns))],
                          "psi int, offset double, columns array<string>") \
        .write.mode("overwrite").parquet(f"{path}/meta")


def load_forest(spark: SparkSession, path: str) -> forest.ForestModel:
    meta = spark.read.parquet(f"{path}/meta").first()
    nodes = spark.read.parquet(f"{path}/nodes").toPandas()
    return forest.ForestModel.from_nodes(nodes, meta["psi"], meta["offset"], meta["columns"])


def forest_anomaly_detection(spark: SparkSession, folder: str, output: str | None = None,
                             model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Whole forest job: fit, score every complete reading, flag the lowest tenth, store."""
    out = output or table_path(spark, ANOMALY_TABLE)
    models = model_dir or model_location(spark, "iforest", f"{folder}/activity_facts.parquet")
    # Raw training scores are kept next to the model (replaced on every fit).
    staging = f"{models}/training_scores"
    model, scored = fit_and_score_forest(spark, read_facts(spark, folder), staging, seed=seed)
    save_forest(spark, model, models)
    scored.select(*ANOMALY_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*ANOMALY_COLUMNS)


def stored_forest(spark: SparkSession, folder: str, model_dir: str | None = None) -> forest.ForestModel:
    """The forest kept by ``forest_anomaly_detection``, fitted now if none is stored."""
    models = model_dir or model_location(spark, "iforest", f"{folder}/activity_facts.parquet")
    if not path_exists(spark, f"{models}/meta/_SUCCESS"):
        forest_anomaly_detection(spark, folder, output=f"{models}/training_flags", model_dir=models)
    return load_forest(spark, models)


def score_new_facts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Score the long-term facts without stored detector output and append the results; returns them.

    ``target`` names the stored output, which starts as a copy of the folder's
    ``longterm_anomalies``; without a name, the job works on a new copy.
    Readings with a missing channel are not scored.
    """
    target = target or table_path(spark, f"longterm_anomalies-{uuid.uuid4().hex}")
    if not path_exists(spark, f"{target}/_SUCCESS"):
        read_table(spark, folder, "longterm_anomalies").select(*ANOMALY_COLUMNS).write.mode("overwrite").parquet(target)
    done = spark.read.parquet(target).select("subject_id", "timestamp")
    facts = read_table(spark, folder, "longterm_facts").where(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FACT_CHANNELS))
    new = distinct_facts(facts.join(done, ["subject_id", "timestamp"], "left_anti"))
    scored = new_batch(forest.apply_model(new, stored_forest(spark, folder)).select(*ANOMALY_COLUMNS), target)
    scored.write.mode("append").parquet(target)
    return scored


# --- Reference SQL -----------------------------------------------------------

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in FACT_CHANNELS)

SCALE_FEATURES_SQL = f"""
WITH f AS (SELECT * FROM (SELECT DISTINCT ON (subject_id, timestamp) * FROM activity_facts)
           WHERE {_COMPLETE}),
s AS (SELECT {", ".join(f"stddev_samp({c}) AS s_{c}" for c in FACT_CHANNELS)} FROM f)
SELECT subject_id, timestamp,
       [{", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END"
                   for c in FACT_CHANNELS)}] AS features
FROM f, s
"""
