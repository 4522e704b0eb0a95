"""What departs from a subject's own normal: readings, days and sensors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelytics.functions.numbers import is_infinite, is_missing
from carelytics.schemas import FACT_CHANNELS, FACT_COLUMNS

ROUTINE_DAYS = 7


def _finite(channel: str) -> Column:
    return F.when(~is_missing(F.col(channel)) & ~is_infinite(F.col(channel)), F.col(channel))


def explain_anomalies(anomalies: DataFrame, facts: DataFrame, activities: DataFrame, channels: DataFrame,
                      sensors: DataFrame) -> DataFrame:
    """The channel that departs most from the subject's own mean, for each flagged reading.

    A departure is counted in the subject's sample deviations of that channel,
    over finite values.  Anomalies without a reading or any defined departure
    have no row.  ``facts`` has one row per subject and time.
    """
    flagged = anomalies.where("is_anomaly = 1").select("subject_id", "timestamp").distinct()
    moments = facts.groupBy("subject_id").agg(
        *[F.avg(_finite(c)).alias(f"{c}_mean") for c in FACT_CHANNELS],
        *[F.stddev_samp(_finite(c)).alias(f"{c}_dev") for c in FACT_CHANNELS])
    departure = {c: F.when(F.col(f"{c}_dev") > 0, F.abs(_finite(c) - F.col(f"{c}_mean")) / F.col(f"{c}_dev")) for c in sorted(FACT_CHANNELS)}
    read = (facts.join(flagged, ["subject_id", "timestamp"]).join(moments, "subject_id")
            .withColumns({f"{c}_off": x for c, x in departure.items()})
            .withColumn("departure", F.greatest(*[f"{c}_off" for c in departure])).where("departure IS NOT NULL"))
    first = lambda value: F.coalesce(*[F.when(F.col(f"{c}_off") == F.col("departure"), value(c)) for c in departure])
    found = read.select("subject_id", "timestamp", "activity_id", first(F.lit).alias("channel"), first(F.col).alias("value"), "departure")
    fitted = channels.join(sensors, "sensor_id").select("channel", "sensor_location", "sensor_type")
    names = activities.select(F.col("activity_type_id").alias("activity_id"), "activity_name")
    return (found.join(fitted, "channel", "left").join(names, "activity_id", "left")
            .select("subject_id", "timestamp", "channel", "value", "departure", "sensor_location", "sensor_type", "activity_name"))


def routine_deviations(facts: DataFrame, days: int = ROUTINE_DAYS) -> DataFrame:
    """How far each day's routine departs from the mean of the subject's latest earlier days.

    A routine is the share of readings in each hour and activity.  Every share
    is handed to its own day and to the ``days`` days with readings after it, so
    no day is compared with others row by row.
    """
    hours = facts.groupBy("subject_id", F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour"), "activity_id").count()
    by_day = hours.groupBy("subject_id", "day").agg(F.sum("count").alias("readings")).withColumn(
        "day_no", F.row_number().over(Window.partitionBy("subject_id").orderBy("day")))
    shares = hours.join(by_day, ["subject_id", "day"]).withColumn("share", F.col("count") / F.col("readings"))
    spread = shares.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days))))
    own, usual = (F.coalesce(F.sum(F.when(x, F.col("share"))), F.lit(0.0)) for x in (F.col("later") == 0, F.col("later") > 0))
    apart = (spread.groupBy("subject_id", (F.col("day_no") + F.col("later")).alias("day_no"), "hour", "activity_id")
             .agg(F.abs(own - usual / days).alias("apart"))
             .where(F.col("day_no") > days)
             .groupBy("subject_id", "day_no").agg((F.sum("apart") / 2).alias("deviation")))
    return by_day.join(apart, ["subject_id", "day_no"]).select("subject_id", "day", "readings", "deviation")


def all_facts(*tables: DataFrame) -> DataFrame:
    """Several fact tables as one; a reading in more than one counts once, from the first."""
    ranked = [t.select(*FACT_COLUMNS, F.lit(i).alias("_table")) for i, t in enumerate(tables)]
    values = F.struct("_table", *[c for c in FACT_COLUMNS if c not in ("subject_id", "timestamp")])
    return (reduce(DataFrame.unionAll, ranked).groupBy("subject_id", "timestamp").agg(F.min_by(values, "_table").alias("x"))
            .select("subject_id", "timestamp", "x.*").select(*FACT_COLUMNS))


def sensor_channel_health(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Shares of null, NaN, unchanged and implausible values per subject, day and channel.

    ``channels`` gives the sensor and the plausible range of a channel; it has a
    row for each channel at most.
    """
    limits = {r.channel: r for r in channels.where(F.col("channel").isin(FACT_CHANNELS)).collect()}
    before = Window.partitionBy("subject_id", "day").orderBy("timestamp")
    days = facts.withColumn("day", F.to_date("timestamp"))
    days = days.select("subject_id", "day", *FACT_CHANNELS, *[F.lag(c).over(before).alias(f"{c}_before") for c in FACT_CHANNELS])

    def counts(c: str) -> list[Column]:
        value, limit = F.col(c), limits.get(c)
        beyond = [value < limit.min_value] if limit and limit.min_value is not None else []
        beyond += [value > limit.max_value] if limit and limit.max_value is not None else []
        there = ~is_missing(value)
        return [F.count_if(value.isNull()).alias(f"{c}_null"), F.count_if(F.isnan(value)).alias(f"{c}_nan"),
                F.count_if(there & (value == F.col(f"{c}_before"))).alias(f"{c}_stuck"),
                F.count_if(there & reduce(Column.__or__, beyond, F.lit(False))).alias(f"{c}_beyond")]

    summed = days.groupBy("subject_id", "day").agg(F.count("*").alias("readings"), *[x for c in FACT_CHANNELS for x in counts(c)])
    share = lambda c, kind, name: (F.col(f"{c}_{kind}") / F.col("readings")).alias(name)
    rows = [F.struct(F.lit(c).alias("channel"), F.lit(limits[c].sensor_id if c in limits else None).cast("bigint").alias("sensor_id"),
                     "readings", share(c, "null", "null_share"), share(c, "nan", "nan_share"), share(c, "stuck", "stuck_share"),
                     share(c, "beyond", "out_of_range_share")) for c in FACT_CHANNELS]
    return summed.select("subject_id", "day", F.inline(F.array(*rows)))
