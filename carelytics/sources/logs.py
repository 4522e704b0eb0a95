"""Readers for landed wearable log files.

A log file is headerless text: 23 decimal channel values and an integer
activity label per line.  Lines are available either as a table of
(path, line_no, line) or as text files on storage; ``read_landed_lines``
turns the latter into the former.  Parsing is pure column expressions, so
it runs inside whole-stage code generation and splits freely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelytics.functions.numbers import parse_float_token, parse_int_token
from carelytics.functions.paths import subject_from_name
from carelytics.schemas import CHANNELS, LABEL


def _strip_final_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def _parsed(tokens: Column) -> Column:
    """One array of the 23 parsed channel values (missing tokens give null)."""
    padded = F.transform(F.array(*[F.lit(i) for i in range(len(CHANNELS))]),
                         lambda i: F.get(tokens, i))
    return F.transform(padded, parse_float_token)


def _fields(values: str, tokens: Column) -> list[Column]:
    cols = [F.col(values)[i].alias(c) for i, c in enumerate(CHANNELS)]
    cols.append(parse_int_token(F.get(tokens, len(CHANNELS))).alias(LABEL))
    return cols


def parse_single_space(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split every line on each single space, as a fixed-schema CSV reader with sep=' '.

    Doubled spaces give empty (null) fields and shift later ones; a
    tab-separated line is one field.  Empty lines give no row.
    """
    text = _strip_final_cr(F.col(line_col))
    kept = lines.withColumn("_text", text).where(F.col("_text") != "")
    # At most 24 fields are read; the 25th piece holds any remainder.
    tokens = F.split(F.col("_text"), " ", len(CHANNELS) + 2)
    others = [c for c in lines.columns if c != line_col]
    staged = kept.select(*others, tokens.alias("_tokens"))
    staged = staged.withColumn("_values", _parsed(F.col("_tokens")))
    return staged.select(*others, *_fields("_values", F.col("_tokens")))


def parse_whitespace(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split every line on runs of white space; leading and trailing blanks are ignored."""
    text = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    kept = lines.withColumn("_text", text).where(F.col("_text") != "")
    tokens = F.split(F.col("_text"), r"\s+", len(CHANNELS) + 2)
    others = [c for c in lines.columns if c != line_col]
    staged = kept.select(*others, tokens.alias("_tokens"))
    staged = staged.withColumn("_values", _parsed(F.col("_tokens")))
    return staged.select(*others, *_fields("_values", F.col("_tokens")))


def select_logs(lines: DataFrame, suffix: str = ".log", path_col: str = "path") -> DataFrame:
    """Lines of files whose path ends exactly in ``suffix`` (case matters)."""
    return lines.where(F.col(path_col).endswith(suffix))


def rejected_rows(parsed: DataFrame, path_col: str = "path") -> DataFrame:
    """Per file: parsed rows with at least one null field."""
    any_null = F.lit(False)
    for c in [*CHANNELS, LABEL]:
        any_null = any_null | F.col(c).isNull()
    return parsed.groupBy(path_col).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("rejected"))


def file_summary(lines: DataFrame, suffix: str = ".log") -> DataFrame:
    """Per selected file: subject id, number of lines and blank lines."""
    blank = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "") == ""
    return (select_logs(lines, suffix).groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(blank).alias("blank_lines"))
            .select("path", subject_from_name(F.col("path")).alias("subject_id"),
                    "lines", "blank_lines"))


def read_landed_lines(spark: SparkSession, root: str, glob: str = "*.log") -> DataFrame:
    """Read text files under ``root`` as (path, line_no, line).

    Files are split across tasks; line numbers are recovered from each
    split's start offset in the file and the row order within the split,
    numbered per file with one window over the (small) per-split counts.
    """
    from pyspark.sql import Window

    raw = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
           .text(root)
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    splits = raw.groupBy("path", "_block").agg(F.count(F.lit(1)).alias("_n"),
                                               F.min("_id").alias("_first"))
    before = Window.partitionBy("path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (raw.join(offsets.select("path", "_block", "_first", "_offset"), ["path", "_block"])
            .select("path", (F.col("_id") - F.col("_first") + F.col("_offset")).alias("line_no"),
                    "line"))


def read_logs(spark: SparkSession, root: str, split: str = "whitespace",
              glob: str = "*.log") -> DataFrame:
    """Parsed rows of the log files under ``root``: path, line_no, 23 channels, label.

    ``split='space'`` splits on each single space as a fixed-schema CSV
    reader does; ``split='whitespace'`` splits on runs of white space.
    """
    lines = read_landed_lines(spark, root, glob)
    if split == "space":
        return parse_single_space(lines)
    if split == "whitespace":
        return parse_whitespace(lines)
    raise ValueError(f"unknown split: {split}")
