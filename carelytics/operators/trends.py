"""How a subject's weeks change, and heart rates counted from the ECG."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelytics.functions.numbers import is_infinite, is_missing

LINES_PER_SECOND = 50
PEAK_REACH = 15
LONGEST_INTERVAL = 2 * LINES_PER_SECOND
BLOCK_LINES = 1 << 16


def _week(time: str) -> Column:
    return F.to_date(F.date_trunc("week", time)).alias("week_start")


def weekly_trend(readings: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Readings, worn minutes, activity mix and anomaly rate per subject and week, with changes.

    A reading may occur more than once in ``readings`` and counts once; the
    smallest ``priority`` decides on its activity.  Every anomaly row counts.
    Changes refer to the calendar week before and are null without it.
    """
    # one shuffle by minute settles both repeated readings and worn minutes
    minute = Window.partitionBy("subject_id", "minute").orderBy("timestamp", "priority")
    once = (readings.withColumn("minute", F.date_trunc("minute", "timestamp"))
            .withColumn("before", F.lag("timestamp").over(minute))
            .where("before IS NULL OR before <> timestamp"))
    mix = once.groupBy("subject_id", _week("timestamp"), "activity_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("before").isNull()).alias("minutes"))
    worn = (mix.groupBy("subject_id", "week_start")
            .agg(F.sum("n").alias("readings"), F.sum("minutes").alias("worn_minutes"),
                 F.array_sort(F.collect_list(F.struct("activity_id", "n"))).alias("mix"))
            .withColumns({"activity_ids": F.col("mix.activity_id"),
                          "activity_shares": F.transform("mix.n", lambda n: n / F.col("readings"))}).drop("mix"))
    flagged = anomalies.groupBy("subject_id", _week("timestamp")).agg(F.avg(F.when(F.col("is_anomaly") == 1, 1.0).otherwise(0.0)).alias("anomaly_rate"))
    weeks = worn.join(flagged, ["subject_id", "week_start"], "full").withColumns({
        "readings": F.coalesce("readings", F.lit(0)), "worn_minutes": F.coalesce("worn_minutes", F.lit(0)),
        "activity_ids": F.coalesce("activity_ids", F.array().cast("array<bigint>")),
        "activity_shares": F.coalesce("activity_shares", F.array().cast("array<double>"))})

    values = ["week_start", "readings", "worn_minutes", "activity_ids", "activity_shares", "anomaly_rate"]
    earlier = F.lag(F.struct(*values)).over(Window.partitionBy("subject_id").orderBy("week_start"))
    compared = weeks.withColumn("_last", earlier).withColumn(
        "_last", F.when(F.col("_last.week_start") == F.date_sub("week_start", 7), F.col("_last")))
    share = lambda week, i: f"coalesce(try_element_at({week}activity_shares, nullif(CAST(array_position({week}activity_ids, {i}) AS INT), 0)), 0D)"
    apart = F.expr(f"""CASE WHEN readings > 0 AND _last.readings > 0 THEN aggregate(array_union(activity_ids, _last.activity_ids), 0D,
        (total, i) -> total + abs({share('', 'i')} - {share('_last.', 'i')})) / 2 END""")
    change = lambda name: (F.col(name) - F.col(f"_last.{name}")).alias(f"{name}_change")
    return compared.select("subject_id", *values, change("readings"), change("worn_minutes"), apart.alias("activity_change"), change("anomaly_rate"))


def heart_rates(recordings: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Heart rate per subject and activity, from the time between beats in the chest ECG.

    ``recordings`` has ``subject_id``, ``line_no``, ``ecg_1`` and
    ``activity_label``, one row for each line.  A beat is the first highest line
    within 15 lines on either side, more than a sample deviation above the
    subject's mean.  A line that outdoes a beat is that high as well, so only
    high lines are compared.  Longer intervals than two seconds are gaps, hence
    a block of lines needs no more than the lines just around it, and no task
    holds a whole recording.
    """
    finite = recordings.where(~is_missing(F.col("ecg_1")) & ~is_infinite(F.col("ecg_1"))).withColumn("ecg_1", F.col("ecg_1").cast("double"))
    usual = finite.groupBy("subject_id").agg((F.avg("ecg_1") + F.stddev_samp("ecg_1")).alias("high"))
    high = finite.join(usual, "subject_id").where("ecg_1 > high").drop("high")

    reach = LONGEST_INTERVAL + PEAK_REACH
    block = lambda line: F.floor(line / F.lit(block_lines))
    own = block(F.col("line_no"))
    copied = high.withColumn("block", F.explode(F.array_distinct(F.array(block(F.col("line_no") - PEAK_REACH), own, block(F.col("line_no") + reach)))))
    lines = Window.partitionBy("subject_id", "block").orderBy("line_no")
    top = lambda start, end: F.max("ecg_1").over(lines.rangeBetween(start, end))
    beats = (copied.withColumns({"before": top(-PEAK_REACH, -1), "after": top(1, PEAK_REACH)})
             .where("(before IS NULL OR before < ecg_1) AND (after IS NULL OR after <= ecg_1)")
             .withColumn("lines", F.col("line_no") - F.lag("line_no").over(lines)))
    intervals = (beats.where((own == F.col("block")) & (F.col("lines") <= LONGEST_INTERVAL) & (F.col("activity_label") != 0))
                 .withColumn("seconds", F.col("lines") / LINES_PER_SECOND))
    return intervals.groupBy("subject_id", "activity_label").agg(
        F.count("*").alias("intervals"), (60 / F.avg("seconds")).alias("heart_rate"), F.stddev_samp("seconds").alias("interval_deviation"))
