"""Monitoring and alert tables built from facts and stored detector output.

These are the tables a dashboard or an alert service reads: anomaly
occurrences per hour, health scores, per-subject thresholds, low-activity
alerts, per-viewer summaries and a caregiver feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.functions.timebuckets import bucket_start
from carelytics.operators.rolling import rolling

DEFAULT_MAX_ANOMALY_RATE = 0.1
CLINICAL_ROLES = ["nurse", "physician"]


def anomaly_rate_by_activity(anomalies: DataFrame, facts: DataFrame,
                             activities: DataFrame) -> DataFrame:
    """Share of stored anomaly flags per activity name.

    Stored rows are first reduced per (subject, timestamp) — repeats keep
    their weight — so the join to facts sees each reading once.
    """
    per_reading = anomalies.groupBy("subject_id", "timestamp").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("is_anomaly") == 1).alias("_anoms"))
    with_activity = per_reading.join(
        facts.select("subject_id", "timestamp", "activity_id"), ["subject_id", "timestamp"], "inner")
    per_id = with_activity.groupBy("activity_id").agg(
        F.sum("_rows").alias("_rows"), F.sum("_anoms").alias("_anoms"))
    dim = (activities.select(
        F.col("activity_type_id").alias("activity_id"), "activity_name"))
    return (per_id.join(dim, "activity_id", "inner")
            .groupBy("activity_name")
            .agg(F.sum("_rows").cast("bigint").alias("scored_rows"),
                 F.sum("_anoms").cast("bigint").alias("anomalies"))
            .withColumn("anomaly_rate", F.col("anomalies") / F.col("scored_rows")))


def anomaly_occurrences(anomalies: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Anomaly count, rate and lowest score per subject and clock hour."""
    return (anomalies.withColumn("bucket_start", bucket_start(F.col("timestamp"), bucket))
            .groupBy("subject_id", "bucket_start")
            .agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.count_if(F.col("is_anomaly") == 1).alias("anomalies"),
                 F.min("anomaly_score").alias("min_score"))
            .withColumn("anomaly_rate", F.col("anomalies") / F.col("scored_rows"))
            .select("subject_id", "bucket_start", "scored_rows", "anomalies",
                    "anomaly_rate", "min_score"))


def health_score(anomalies: DataFrame) -> DataFrame:
    """100 x share of unflagged scored readings per subject (no clinical meaning)."""
    return (anomalies.groupBy("subject_id")
            .agg(F.count(F.lit(1)).alias("scored_rows"),
                 F.avg((F.col("is_anomaly") == 1).cast("double")).alias("anomaly_rate"))
            .withColumn("health_score", 100 * (1 - F.col("anomaly_rate"))))


def subject_thresholds(settings: DataFrame) -> DataFrame:
    """Latest max_anomaly_rate per subject (ties: the larger non-null value).

    A struct compares field by field and a null sorts lowest, so the max of
    (updated_at, value) is the latest row, preferring a set value.
    """
    return (settings.groupBy("subject_id")
            .agg(F.max(F.struct("updated_at", "max_anomaly_rate")).alias("_latest"))
            .select("subject_id", F.col("_latest.max_anomaly_rate").alias("_setting")))


def threshold_alerts(occurrences: DataFrame, settings: DataFrame,
                     default_rate: float = DEFAULT_MAX_ANOMALY_RATE) -> DataFrame:
    """Subject-hours whose anomaly rate is above the subject's threshold."""
    limits = subject_thresholds(settings)
    return (occurrences.join(limits, "subject_id", "left")
            .withColumn("threshold", F.coalesce(F.col("_setting"), F.lit(default_rate)))
            .where(F.col("anomaly_rate") > F.col("threshold"))
            .select("subject_id", "bucket_start", "scored_rows", "anomaly_rate", "threshold"))


def activity_drop_alerts(facts: DataFrame, anomaly_dim: DataFrame, history: int = 5,
                         ratio: float = 0.5, label: str = "Low activity") -> DataFrame:
    """Minutes whose movement intensity falls below ``ratio`` x the recent average.

    Intensity is the sum of the chest x and y sample deviations within a
    one-minute bucket; the recent average is over the subject's previous
    ``history`` buckets that have an intensity, however far back.
    """
    minutes = (facts.withColumn("bucket_start", bucket_start(F.col("timestamp"), "1 minute"))
               .groupBy("subject_id", "bucket_start")
               .agg((F.stddev_samp("chest_acc_x") + F.stddev_samp("chest_acc_y"))
                    .alias("intensity"))
               .where(F.col("intensity").isNotNull()))
    rolled = rolling(minutes, ["subject_id"], ["bucket_start"],
                     [("trailing_mean", "mean", "intensity")],
                     preceding=history, following=-1, frame_count="_prior")
    drops = rolled.where((F.col("_prior") == history)
                         & (F.col("intensity") < ratio * F.col("trailing_mean")))
    dim = (anomaly_dim.where(F.col("anomaly_name") == F.lit(label))
                            .select("anomaly_id", "anomaly_name", "severity"))
    return (drops.withColumn("anomaly_name", F.lit(label))
            .join(dim, "anomaly_name", "inner")
            .select("subject_id", "bucket_start", "intensity", "trailing_mean",
                    "anomaly_id", "anomaly_name", "severity"))


def subject_daily_dashboard(facts: DataFrame, anomalies: DataFrame) -> DataFrame:
    """One row per subject and day from facts and detector output."""
    daily_facts = (facts.withColumn("day", F.to_date("timestamp"))
                   .groupBy("subject_id", "day")
                   .agg(F.count(F.lit(1)).alias("readings"),
                        F.count_distinct(F.date_trunc("minute", "timestamp")).alias("worn_minutes"),
                        F.count_distinct(F.when(F.col("activity_id") != 0, F.col("activity_id")))
                        .alias("activities")))
    daily_anoms = (anomalies.withColumn("day", F.to_date("timestamp"))
                   .groupBy("subject_id", "day")
                   .agg(F.count(F.lit(1)).alias("scored_rows"),
                        F.count_if(F.col("is_anomaly") == 1).alias("anomalies")))
    both = daily_facts.join(daily_anoms, ["subject_id", "day"], "full_outer")
    zero = F.lit(0).cast("bigint")
    rate = F.when(F.col("scored_rows") > 0, F.col("anomalies") / F.col("scored_rows"))
    return (both.select(
        "subject_id", "day",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("readings", "worn_minutes", "activities", "scored_rows", "anomalies")])
        .withColumn("anomaly_rate", rate)
        .withColumn("health_score", 100 * (1 - F.col("anomaly_rate"))))


def distinct_grants(access: DataFrame) -> DataFrame:
    """Viewer grants with repeats counted once."""
    return access.dropDuplicates(["viewer_id", "subject_id"]).select(
        "viewer_id", "viewer_role", "subject_id")


def stakeholder_view(access: DataFrame, facts: DataFrame) -> DataFrame:
    """Per viewer and visible subject: readings, last reading, ECG mean for clinical roles."""
    per_subject = facts.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("timestamp").alias("last_seen"),
        F.avg("ecg_1").alias("_avg_ecg_1"))
    return (distinct_grants(access).join(per_subject, "subject_id", "inner")
            .select("viewer_id", "subject_id", "viewer_role", "readings", "last_seen",
                    F.when(F.col("viewer_role").isin(CLINICAL_ROLES), F.col("_avg_ecg_1"))
                    .alias("avg_ecg_1")))


def caregiver_alert_feed(access: DataFrame, rate_alerts: DataFrame,
                         drop_alerts: DataFrame) -> DataFrame:
    """Every alert routed to every viewer granted its subject."""
    alerts = (rate_alerts.select("subject_id", F.lit("high_anomaly_rate").alias("kind"),
                                 F.col("bucket_start").alias("alert_time"),
                                 F.col("anomaly_rate").alias("value"))
              .unionByName(drop_alerts.select("subject_id", F.lit("low_activity").alias("kind"),
                                              F.col("bucket_start").alias("alert_time"),
                                              F.col("intensity").alias("value"))))
    return (alerts.join(distinct_grants(access), "subject_id", "inner")
            .select("viewer_id", "viewer_role", "subject_id", "kind", "alert_time", "value"))
