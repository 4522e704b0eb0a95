"""Reports over the fact table: activities, subjects, sensors and time.

Facts are large and one subject may hold a big share of them, so reports
aggregate facts first (partial aggregation runs before the shuffle) and
join dimensions to the much smaller aggregate.  Fixed dimensions are
broadcast after a size check; a join that must see every reading uses a
broadcast dimension so the hot subject never meets a shuffle on its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelytics.functions.numbers import seconds_between
from carelytics.functions.timebuckets import bucket_start
from carelytics.operators.rolling import rolling
from carelytics.schemas import CHANNEL_SENSOR, FACT_CHANNELS, FACT_COLUMNS


def activity_features(facts: DataFrame) -> DataFrame:
    """Per activity id (0 excluded): ECG means, chest deviations, span and intensity."""
    agg = (facts.where(F.col("activity_id") != 0)
           .groupBy("activity_id")
           .agg(F.avg("ecg_1").alias("avg_ecg_1"),
                F.avg("ecg_2").alias("avg_ecg_2"),
                F.stddev_samp("chest_acc_x").alias("chest_acc_x_deviation"),
                F.stddev_samp("chest_acc_y").alias("chest_acc_y_deviation"),
                F.stddev_samp("chest_acc_z").alias("chest_acc_z_deviation"),
                F.min("timestamp").alias("_first"),
                F.max("timestamp").alias("_last")))
    return agg.select(
        "activity_id", "avg_ecg_1", "avg_ecg_2", "chest_acc_x_deviation",
        "chest_acc_y_deviation", "chest_acc_z_deviation",
        seconds_between(F.col("_first"), F.col("_last")).cast("bigint")
        .alias("activity_duration_seconds"),
        (F.col("chest_acc_x_deviation") + F.col("chest_acc_y_deviation"))
        .alias("activity_intensity"))


def with_activity_names(facts: DataFrame, activities: DataFrame,
                        extra: Sequence[str] = ()) -> DataFrame:
    """Inner join of facts to the activity dimension on activity_id = activity_type_id."""
    dim = (activities.select(
        F.col("activity_type_id").alias("_type_id"), "activity_name", *extra))
    return (facts.join(dim, facts["activity_id"] == dim["_type_id"], "inner")
            .drop("_type_id"))


def activity_patterns(facts: DataFrame, subjects: DataFrame, activities: DataFrame) -> DataFrame:
    """Readings per known subject and named activity."""
    per_pair = facts.groupBy("subject_id", "activity_id").agg(
        F.count(F.lit(1)).alias("_n"))
    known = per_pair.join(subjects.select("subject_id").distinct(), "subject_id", "left_semi")
    named = with_activity_names(known, activities)
    return named.groupBy("subject_id", "activity_name").agg(
        F.sum("_n").cast("bigint").alias("activity_count"))


def sensor_performance(facts: DataFrame, activities: DataFrame,
                       activity_name: str = "Running") -> DataFrame:
    """Time and chest axes of every reading of one named activity (exact name match)."""
    wanted = activities.where(F.col("activity_name") == F.lit(activity_name))
    matched = with_activity_names(facts, wanted)
    return matched.select("timestamp", "chest_acc_x", "chest_acc_y", "chest_acc_z")


def facts_with_subjects(facts: DataFrame, subjects: DataFrame) -> DataFrame:
    dim = (subjects.select(
        "subject_id", "age", "gender", "height", "weight", "medical_history"))
    return facts.join(dim, "subject_id", "inner").select(
        *FACT_COLUMNS, "age", "gender", "height", "weight", "medical_history")


def facts_with_activities(facts: DataFrame, activities: DataFrame) -> DataFrame:
    return with_activity_names(facts, activities, extra=["duration_minutes"]).select(
        *FACT_COLUMNS, "activity_name", "duration_minutes")


def subject_activity_summary(facts: DataFrame, activities: DataFrame) -> DataFrame:
    named = with_activity_names(facts, activities)
    return (named.groupBy("subject_id", "activity_name")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"),
                 F.avg("ecg_1").alias("avg_ecg_1"),
                 (F.stddev_samp("chest_acc_x") + F.stddev_samp("chest_acc_y"))
                 .alias("activity_intensity")))


def slice_by_sensor(facts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per physical sensor: count, mean, min and max of its channels' values.

    Channels are aggregated in one wide pass over the facts; only the 11
    per-channel summaries are reshaped and merged per sensor.
    """
    aggs = []
    for c in FACT_CHANNELS:
        aggs += [F.count(c).alias(f"{c}__n"), F.sum(c).alias(f"{c}__sum"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = facts.agg(*aggs)
    parts = [F.struct(F.lit(CHANNEL_SENSOR[c]).cast("bigint").alias("sensor_id"),
                      F.col(f"{c}__n").alias("n"), F.col(f"{c}__sum").alias("s"),
                      F.col(f"{c}__min").alias("lo"), F.col(f"{c}__max").alias("hi"))
             for c in FACT_CHANNELS]
    per_channel = wide.select(F.explode(F.array(*parts)).alias("p")).select("p.*")
    per_sensor = (per_channel.groupBy("sensor_id")
                  .agg(F.sum("n").cast("bigint").alias("value_count"),
                       F.sum("s").alias("_sum"), F.min("lo").alias("min_value"),
                       F.max("hi").alias("max_value"))
                  .where(F.col("value_count") > 0)
                  .withColumn("mean_value", F.col("_sum") / F.col("value_count")))
    dim = (sensors.select("sensor_id", "sensor_location", "sensor_type", "units"))
    return per_sensor.join(dim, "sensor_id", "inner").select(
        "sensor_id", "sensor_location", "sensor_type", "units", "value_count",
        "mean_value", "min_value", "max_value")


def slice_by_subject_attributes(facts: DataFrame, subjects: DataFrame) -> DataFrame:
    """Readings and ECG means per gender, medical history and age band."""
    per_subject = facts.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("ecg_1").alias("_s1"), F.count("ecg_1").alias("_n1"),
        F.sum("ecg_2").alias("_s2"), F.count("ecg_2").alias("_n2"))
    dim = subjects.select("subject_id", "gender", "medical_history",
                          (F.floor(F.col("age") / 10) * 10).cast("bigint").alias("age_band"))
    joined = per_subject.join(dim, "subject_id", "inner")
    return (joined.groupBy("gender", "medical_history", "age_band")
            .agg(F.count(F.lit(1)).alias("subjects"),
                 F.sum("_n").cast("bigint").alias("readings"),
                 (F.sum("_s1") / F.sum("_n1")).alias("avg_ecg_1"),
                 (F.sum("_s2") / F.sum("_n2")).alias("avg_ecg_2")))


def channel_quantiles(facts: DataFrame, probabilities: Sequence[float] = (0.01, 0.05, 0.5, 0.95, 0.99),
                      accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of each channel from one pass of mergeable sketches."""
    aggs = []
    for c in FACT_CHANNELS:
        aggs += [F.count(c).alias(f"{c}__n"),
                 F.percentile_approx(c, list(probabilities), accuracy).alias(f"{c}__q")]
    wide = facts.agg(*aggs)
    names = [f"p{int(round(p * 100)):02d}" for p in probabilities]
    rows = [F.struct(F.lit(c).alias("channel"), F.col(f"{c}__n").alias("n"),
                     *[F.col(f"{c}__q")[i].alias(n) for i, n in enumerate(names)])
            for c in FACT_CHANNELS]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def channel_series(facts: DataFrame, keys: Sequence[Column | str], names: Sequence[str]) -> DataFrame:
    """Count, mean, min and max of every channel per key, one row per key and channel.

    Aggregates all channels in one wide pass, then reshapes the (much
    smaller) result; channels without a value in a group are left out.
    """
    aggs = []
    for c in FACT_CHANNELS:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    wide = facts.groupBy(*keys).agg(*aggs)
    rows = [F.struct(F.lit(c).alias("channel"), F.col(f"{c}__n").alias("value_count"),
                     F.col(f"{c}__mean").alias("mean_value"),
                     F.col(f"{c}__min").alias("min_value"),
                     F.col(f"{c}__max").alias("max_value")) for c in FACT_CHANNELS]
    return (wide.select(*names, F.explode(F.array(*rows)).alias("r"))
            .select(*names, "r.*").where(F.col("value_count") > 0))


def sensor_timeseries(facts: DataFrame, bucket: str | int = "1 minute") -> DataFrame:
    keyed = facts.withColumn("bucket_start", bucket_start(F.col("timestamp"), bucket))
    return channel_series(keyed, ["subject_id", "bucket_start"], ["subject_id", "bucket_start"])


def daily_activity(facts: DataFrame) -> DataFrame:
    """Readings per subject, day and activity, and their share of the subject's day."""
    counts = (facts.withColumn("day", F.to_date("timestamp"))
              .groupBy("subject_id", "day", "activity_id")
              .agg(F.count(F.lit(1)).alias("readings")))
    day = Window.partitionBy("subject_id", "day")
    return counts.withColumn("day_share", F.col("readings") / F.sum("readings").over(day))


def recording_sessions(facts: DataFrame, max_gap_seconds: int = 120) -> DataFrame:
    """Wear sessions per subject: runs of readings with gaps of at most ``max_gap``.

    Each reading learns its neighbours' times from a blocked rolling frame
    of one row on each side, which marks session starts and ends; only
    those boundary rows (one pair per session) are paired up per subject.
    """
    gap = F.make_dt_interval(secs=F.lit(max_gap_seconds))
    framed = rolling(facts.select("subject_id", "timestamp"), ["subject_id"], ["timestamp"],
                     [("_prev", "min", "timestamp"), ("_next", "max", "timestamp")],
                     preceding=1, following=1, keep_position="_pos")
    ts = F.col("timestamp")
    starts = (F.col("_prev") == ts) | (ts - F.col("_prev") > gap)
    ends = (F.col("_next") == ts) | (F.col("_next") - ts > gap)
    marks = (framed.withColumn("_start", starts).withColumn("_end", ends)
             .where(F.col("_start") | F.col("_end")))
    w = Window.partitionBy("subject_id").orderBy("_pos")
    paired = marks.withColumn("_end_ts", F.when(F.col("_end"), ts).otherwise(F.lead(ts).over(w))) \
        .withColumn("_end_pos", F.when(F.col("_end"), F.col("_pos"))
                    .otherwise(F.lead("_pos").over(w)))
    return paired.where(F.col("_start")).select(
        "subject_id", ts.alias("session_start"), F.col("_end_ts").alias("session_end"),
        (F.col("_end_pos") - F.col("_pos") + 1).alias("readings"))


def rolling_channel_features(facts: DataFrame, preceding: int, full_frames_only: bool) -> DataFrame:
    """Trailing mean and sample deviation of the 11 channels per subject.

    With ``full_frames_only`` a value exists only when the frame holds
    ``preceding + 1`` non-null values, and rows lacking any value are
    dropped; otherwise partial frames are used and every row is kept.
    """
    stats, counts = [], []
    for c in FACT_CHANNELS:
        stats += [(f"{c}_mean", "mean", c), (f"{c}_std", "std", c)]
        counts.append((f"{c}__n", c))
    rolled = rolling(facts.select("subject_id", "timestamp", *FACT_CHANNELS), ["subject_id"],
                     ["timestamp"], stats, preceding=preceding,
                     value_counts=counts if full_frames_only else ())
    out_cols = [name for name, _, _ in stats]
    if full_frames_only:
        full = preceding + 1
        rolled = rolled.withColumns({
            name: F.when(F.col(f"{src}__n") == full, F.col(name))
            for name, _, src in stats})
        # a frame that holds NaN is complete, so only missing statistics drop a row
        rolled = rolled.where(" AND ".join(f"{name} IS NOT NULL" for name in out_cols))
    return rolled.select("subject_id", "timestamp", *out_cols)
