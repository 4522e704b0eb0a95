"""Cleaning and standardising wearable recordings.

Every statistic here is one grouped aggregate per series, computed in a
single pass over all channels at once (partial aggregation before the
shuffle), then joined back where rows need it.  The per-series statistics
table has one row per series, so adaptive execution broadcasts it when it is
small and otherwise runs a skew-aware sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelytics.functions.numbers import is_infinite, is_missing, safe_ratio
from carelytics.functions.paths import subject_from_name
from carelytics.schemas import CHANNELS, LABEL


def recording_rows(raw: DataFrame) -> DataFrame:
    """One row per (file_name, line_no), with the subject id of the file."""
    return (raw.dropDuplicates(["file_name", "line_no"])
            .withColumn("subject_id", subject_from_name(F.col("file_name"))))


def any_missing(channels: Sequence[str] = CHANNELS):
    cond = F.lit(False)
    for c in channels:
        cond = cond | is_missing(F.col(c))
    return cond


def any_infinite(channels: Sequence[str] = CHANNELS):
    cond = F.lit(False)
    for c in channels:
        cond = cond | is_infinite(F.col(c))
    return cond


def all_present(channels: Sequence[str] = CHANNELS):
    """Every channel is neither null nor NaN.

    Written as separate AND-ed conditions (not the negation of one OR), so
    the optimizer's constraint inference stays linear when the channels
    are computed expressions, such as freshly parsed fields.
    """
    cond = F.lit(True)
    for c in channels:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def is_labelled(label: str = LABEL):
    return F.col(label).isNotNull() & (F.col(label) != 0)


def keep_labelled_complete(df: DataFrame, channels: Sequence[str] = CHANNELS,
                           label: str = LABEL) -> DataFrame:
    """Rows with an activity (label neither null nor 0) and no null or NaN channel.

    Infinite values are kept, as a row-wise ``dropna`` would keep them.
    """
    return df.where(is_labelled(label) & all_present(channels))


def dropped_rows(df: DataFrame, by: Sequence[str] = ("subject_id",),
                 channels: Sequence[str] = CHANNELS, label: str = LABEL) -> DataFrame:
    """Per series: rows dropped as unlabelled, and labelled rows dropped as incomplete."""
    unlabelled = ~is_labelled(label)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(unlabelled).alias("unlabelled"),
        F.count_if(~unlabelled & any_missing(channels)).alias("incomplete"),
    )


def series_stats(df: DataFrame, by: Sequence[str], channels: Sequence[str]) -> DataFrame:
    """Wide table: per series, n and mean / sample / population deviation of each channel."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in channels:
        aggs += [F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__samp"),
                 F.stddev_pop(c).alias(f"{c}__pop")]
    return df.groupBy(*by).agg(*aggs)


def channel_moments(df: DataFrame, by: Sequence[str] = ("subject_id",),
                    channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Long table: one row per series and channel with n, mean, stddev_samp, stddev_pop."""
    wide = series_stats(df, by, channels)
    structs = [F.struct(F.lit(c).alias("channel"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.col(f"{c}__samp").alias("stddev_samp"),
                        F.col(f"{c}__pop").alias("stddev_pop")) for c in channels]
    return (wide.select(*by, F.col("_n").alias("n"), F.explode(F.array(*structs)).alias("m"))
            .select(*by, "m.channel", "n", "m.mean", "m.stddev_samp", "m.stddev_pop"))


def standardize(df: DataFrame, by: Sequence[str] = ("subject_id",),
                channels: Sequence[str] = CHANNELS, ddof: int = 1) -> DataFrame:
    """Replace each channel by (x - mean) / deviation within its series.

    ``ddof=1`` divides the variance by n - 1 (sample), ``ddof=0`` by n
    (population).  A deviation of 0 or null (constant channel, one-row
    series) gives 0.0; otherwise IEEE rules apply (an infinite value makes
    the channel NaN).
    """
    kind = "samp" if ddof == 1 else "pop"
    stats = series_stats(df, by, channels).select(
        *by, *[F.col(f"{c}__mean") for c in channels],
        *[F.col(f"{c}__{kind}") for c in channels])
    # every series has statistics, and a left join costs nothing where only other columns are read
    joined = df.dropna(subset=list(by)).join(stats, list(by), "left")
    replaced = {c: safe_ratio(F.col(c).cast("double") - F.col(f"{c}__mean"),
                              F.col(f"{c}__{kind}")) for c in channels}
    return joined.withColumns(replaced).select(*df.columns)


def label_distribution(df: DataFrame, by: Sequence[str] = ("file_name",),
                       label: str = LABEL) -> DataFrame:
    """Rows per series and non-null label, label 0 included."""
    return (df.where(F.col(label).isNotNull())
            .groupBy(*by, label).agg(F.count(F.lit(1)).alias("row_count")))


def profile_columns(df: DataFrame, channels: Sequence[str] = CHANNELS,
                    label: str = LABEL) -> DataFrame:
    """Type, present, missing and NaN counts of every recording column, in one pass."""
    aggs = []
    for c in channels:
        aggs += [F.count_if(~is_missing(F.col(c))).alias(f"{c}__present"),
                 F.count_if(is_missing(F.col(c))).alias(f"{c}__missing"),
                 F.count_if(F.isnan(c)).alias(f"{c}__nan")]
    aggs += [F.count(label).alias(f"{label}__present"),
             F.count_if(F.col(label).isNull()).alias(f"{label}__missing"),
             F.lit(0).cast("bigint").alias(f"{label}__nan")]
    wide = df.agg(*aggs)
    cols = [(c, "float") for c in channels] + [(label, "int")]
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type"),
                     F.col(f"{c}__present").alias("present"),
                     F.col(f"{c}__missing").alias("missing"),
                     F.col(f"{c}__nan").alias("nan_count")) for c, t in cols]
    return (wide.select(F.explode(F.array(*rows)).alias("p"))
            .select("p.*").withColumn("any_missing", F.col("missing") > 0))


def quality_report(raw: DataFrame, channels: Sequence[str] = CHANNELS,
                   label: str = LABEL) -> DataFrame:
    """Per recording file: stored rows, repeats, label and value problems, stuck channels."""
    # First level: one row per line with its number of stored copies.
    # Copies are identical, so any copy's values stand for the line.
    lines = raw.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(c).alias(c) for c in [*channels, label]])
    kept = is_labelled(label) & ~any_missing(channels)
    aggs = [
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col(label) == 0).alias("unlabelled"),
        F.count_if(F.col(label).isNull()).alias("unknown_label"),
        F.count_if(any_missing(channels)).alias("incomplete"),
        F.count_if(any_infinite(channels)).alias("infinite"),
        F.count_if(kept).alias("kept"),
    ]
    for c in channels:
        value = F.when(kept, F.col(c))
        aggs += [F.min(value).alias(f"{c}__lo"), F.max(value).alias(f"{c}__hi")]
    per_file = lines.groupBy("file_name").agg(*aggs)
    stuck = sum((F.when((F.col("kept") > 0) & (F.col(f"{c}__lo") == F.col(f"{c}__hi")), 1)
                 .otherwise(0) for c in channels), F.lit(0))
    return per_file.select(
        "file_name",
        subject_from_name(F.col("file_name")).alias("subject_id"),
        "rows", "lines", (F.col("rows") - F.col("lines")).alias("repeated_rows"),
        "unlabelled", "unknown_label", "incomplete", "infinite", "kept",
        stuck.cast("int").alias("stuck_channels"))
