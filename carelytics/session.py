"""Spark session settings and shared storage locations.

Jobs never invent storage paths of their own.  Tables are written under the
warehouse folder the session names (``carelytics.warehouse.dir`` when set,
else Spark's ``spark.sql.warehouse.dir``) and streaming checkpoints and
lineage cuts go under the session's ``spark.checkpoint.dir``.  On a cluster
both point at shared storage; tests point them at a scratch folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "carelytics.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: UTC session time, ANSI arithmetic, adaptive
# execution with skew-join splitting and partition coalescing.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # state of exact streams grows with the data, so it is kept on disk
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "carelytics",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on on an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def pin_utc(spark: SparkSession) -> None:
    """Jobs read and bucket event times in UTC, whatever zone the session had."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_dir(spark: SparkSession) -> str:
    """Folder under which warehouse tables are written."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark can reach."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def table_path(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, read from the session.

    ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``) names
    it; without one, checkpoints live in the warehouse folder, which is
    shared storage as well.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = f"{warehouse_dir(spark)}/_checkpoints"
    return root.rstrip("/")


def compute_once(df: DataFrame) -> DataFrame:
    """Write a narrow intermediate table to the shared checkpoint folder.

    It survives lost executors, and later steps read it instead of repeating
    the work.  Where the session names no checkpoint folder, one in the
    warehouse is set.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def source_key(source: str) -> str:
    """Short name of an input.  A path with a scheme is taken as it is, a local one made absolute."""
    path = source if "://" in source else os.path.abspath(source)
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def source_output(spark: SparkSession, name: str, source: str) -> str:
    """Output folder of a batch job over one input, under the warehouse."""
    return f"{warehouse_dir(spark)}/{name}-{source_key(source)}"


def stream_location(spark: SparkSession, job: str, source: str) -> str:
    """Checkpoint folder of one streaming job over one input.

    The input path is part of the name so that the same job over another
    input starts fresh, while a rerun over the same input resumes.
    """
    return f"{checkpoint_dir(spark)}/streams/{job}-{source_key(source)}"


def model_location(spark: SparkSession, model: str, source: str) -> str:
    """Folder of a model fitted on one input table, under the warehouse."""
    return f"{warehouse_dir(spark)}/models/{model}-{source_key(source)}"


def stream_output(spark: SparkSession, job: str, source: str) -> str:
    """Output table folder of one streaming job over one input."""
    return f"{warehouse_dir(spark)}/streams/{job}-{source_key(source)}"
