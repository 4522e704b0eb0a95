"""Where corpus jobs read their tables and keep what they compute once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carelytics.session import checkpoint_dir
from carelytics.sources.tables import read_table

# Documents vary a thousandfold in length, so batches for Python are bounded by
# rows and by bytes.  A longer text makes a batch of its own.
ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = 32 << 20


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder, ready for Arrow-batched functions."""
    bound_batches(spark)
    return read_table(spark, folder, "documents")


def bound_batches(spark: SparkSession) -> None:
    """Keep the texts of one Arrow batch within a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name on the storage that the driver and executors share."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
