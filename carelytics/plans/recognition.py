"""Learn activities from labelled recordings, so that wearers needn't label their days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.operators import recognition
from carelytics.plans.recordings import labelled_complete, recordings
from carelytics.schemas import LABEL
from carelytics.session import compute_once, model_location

EVERYONE = "everyone"


def recognise_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled line with the activity recognised by a model of all other people.

    A model of everybody is stored for ``recognise_unlabelled``.
    """
    rows = labelled_complete(spark, folder)
    sums = compute_once(recognition.activity_sums(rows))
    totals = sums.groupBy(LABEL).agg(*[F.sum(c).alias(c) for c in recognition.SUMS]).withColumn("model", F.lit(EVERYONE))
    recognition.fit(totals, "model").write.mode("overwrite").parquet(model_location(spark, "activities", folder))
    models = compute_once(recognition.fit(recognition.sums_of_others(sums), "subject_id"))
    return recognition.recognise(rows, models, "subject_id").select("subject_id", "line_no", LABEL, "predicted_label")


def recognition_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each activity were recognised as what."""
    return recognise_activities(spark, folder).groupBy(LABEL, "predicted_label").agg(F.count("*").alias("lines"))


def recognise_unlabelled(spark: SparkSession, folder: str, trained_on: str) -> DataFrame:
    """Activities of lines without a label, by the model stored for the recordings in ``trained_on``."""
    rows = recordings(spark, folder).where(F.coalesce(F.col(LABEL), F.lit(0)) == 0).withColumn("model", F.lit(EVERYONE))
    model = spark.read.parquet(model_location(spark, "activities", trained_on))
    return recognition.recognise(rows, model, "model").select("subject_id", "line_no", "predicted_label")
