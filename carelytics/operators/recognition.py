"""Recognise activities from sensor channels, by how each activity spreads its values.

A model holds count, mean and variance of every channel for every activity
(Gaussian naive Bayes).  These come from sums per person and activity, so one
pass over the recordings yields the model of everybody and, for each person, a
model of all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelytics.schemas import CHANNELS, LABEL

SUMS = ["rows", *[f"{c}_{kind}" for c in CHANNELS for kind in ("n", "sum", "squares")]]
# Share of a channel's whole variance added to its variance within an activity.
SMOOTHING = 0.01
# Activities whose likelihoods are computed by one join with the models.
AT_ONCE = 16


def _finite(channel: str) -> Column:
    """The value, or null where it is missing or infinite (NaN compares as larger than infinity)."""
    value = F.col(channel).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def activity_sums(rows: DataFrame) -> DataFrame:
    """Counts, sums and sums of squares of finite values, per subject and activity."""
    sums = [F.count("*").cast("double").alias("rows")]
    for c in CHANNELS:
        x = _finite(c)
        sums += [F.count(x).cast("double").alias(f"{c}_n"), F.sum(x).alias(f"{c}_sum"), F.sum(x * x).alias(f"{c}_squares")]
    return rows.groupBy("subject_id", LABEL).agg(*sums).fillna(0.0)


def sums_of_others(sums: DataFrame) -> DataFrame:
    """For each subject, the sums over everybody else.

    Subjects before and after are added up rather than taking the own sums from
    the total: no rounding error then lets a subject's labels or extreme values
    into the own model.  The driver receives the activity labels only.
    """
    labels = [r[0] for r in sums.select(LABEL).distinct().orderBy(LABEL).collect()]
    everyone = sums.select("subject_id").distinct().withColumn(LABEL, F.explode(F.lit(labels).cast("array<int>")))
    grid = everyone.join(sums, ["subject_id", LABEL], "left")
    before, after = (Window.partitionBy(LABEL).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
                     for order in (F.asc("subject_id"), F.desc("subject_id")))
    part = lambda name, window: F.coalesce(F.sum(name).over(window), F.lit(0.0))
    return grid.select("subject_id", LABEL, *[(part(c, before) + part(c, after)).alias(c) for c in SUMS]).where("rows > 0")


def fit(sums: DataFrame, by: str) -> DataFrame:
    """One model for each value of ``by``: an array of activities with their weight, means and variances."""
    def variance(n: Column, total: Column, squares: Column) -> Column:
        return F.coalesce(F.greatest(F.try_divide(squares, n) - F.pow(F.try_divide(total, n), 2), F.lit(0.0)), F.lit(0.0))

    parts = lambda c: [F.col(f"{c}_{kind}") for kind in ("n", "sum", "squares")]
    activity = F.struct(F.col(LABEL).alias("label"), F.log("rows").alias("weight"),
                        F.array(*[F.try_divide(f"{c}_sum", f"{c}_n") for c in CHANNELS]).alias("means"),
                        F.array(*[variance(*parts(c)) for c in CHANNELS]).alias("variances"))
    whole = F.array(*[SMOOTHING * variance(*[F.sum(x) for x in parts(c)]) + 1e-9 for c in CHANNELS])
    return (sums.groupBy(by).agg(F.array_sort(F.collect_list(activity)).alias("activities"), whole.alias("least"))
            .select(by, F.transform("activities", lambda a: a.withField(
                "variances", F.zip_with(a["variances"], F.col("least"), lambda v, least: v + least))).alias("activities")))


def _side_by_side(models: DataFrame, by: str, activities: range) -> DataFrame:
    """Some activities of each model, a column each, with a field for every number."""
    def numbers(activity: Column) -> list[Column]:
        means, variances = activity["means"], activity["variances"]
        return [x for i, c in enumerate(CHANNELS) for x in (
            means[i].alias(f"{c}_mean"), variances[i].alias(f"{c}_variance"), F.log(variances[i]).alias(f"{c}_log"))]

    fields = F.transform("activities", lambda a: F.struct(a["label"].alias("label"), a["weight"].alias("weight"), *numbers(a)))
    return models.select(by, fields.alias("_fields")).select(by, *[F.get("_fields", F.lit(i)).alias(f"_activity_{i}") for i in activities])


def _likelihood(activity: str) -> str:
    """SQL for the likelihood of an activity; a channel without a value or a mean adds nothing."""
    def term(c: str) -> str:
        away = f"(_{c} - {activity}.{c}_mean)"
        return f"coalesce({away} * {away} / {activity}.{c}_variance + {activity}.{c}_log, 0D)"

    return f"{activity}.weight - (0D + {' + '.join(map(term, CHANNELS))}) / 2"


def recognise(rows: DataFrame, models: DataFrame, by: str) -> DataFrame:
    """Add ``predicted_label``, the likeliest activity by the row's model; null where there is none.

    Infinite and missing values say nothing.  Of equally likely activities the
    smaller label counts.  Likelihoods are written out as arithmetic, which Spark
    compiles; functions over arrays would be interpreted for every value.  The
    driver receives the largest number of activities only.
    """
    count = models.agg(F.max(F.size("activities"))).first()[0] or 0
    found = rows.select("*", *[_finite(c).alias(f"_{c}") for c in CHANNELS],
                        F.lit(None).cast("struct<likelihood: double, label: int>").alias("_best"))
    for start in range(0, count, AT_ONCE):
        activities = range(start, min(start + AT_ONCE, count))
        likely = [F.expr(f"if({a} IS NULL, NULL, struct({_likelihood(a)} AS likelihood, -{a}.label AS label))")
                  for a in (f"_activity_{i}" for i in activities)]
        found = (found.join(_side_by_side(models, by, activities), by, "left")
                 .select(*rows.columns, *[f"_{c}" for c in CHANNELS], F.greatest("_best", *likely).alias("_best")))
    return found.select(*rows.columns, (-F.col("_best.label")).alias("predicted_label"))
