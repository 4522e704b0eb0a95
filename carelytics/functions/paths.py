"""Column expressions over file paths and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_component(path: Column) -> Column:
    """Text after the final '/' (the whole path when there is none)."""
    return F.substring_index(path, "/", -1)


def subject_from_name(path: Column) -> Column:
    """Subject id of a recording file.

    The digits immediately after the first 'subject' in the file name (the
    last path component).  Null when 'subject' is absent or not followed by
    a digit.  Accepts raw names (``rec_subject12.log``) and both processed
    forms (``rec_subject12_processed.csv``, ``processed_rec_subject12.csv``).
    """
    name = last_component(path)
    pos = F.locate("subject", name)
    after = F.substring(name, pos + F.lit(len("subject")), 1 << 20)
    digits = F.regexp_extract(after, r"^([0-9]+)", 1)
    return F.when((pos > 0) & (digits != ""), digits.try_cast("bigint"))


def processed_name(path: Column) -> Column:
    """Name of the processed output of a raw log: ``d/X.log`` -> ``d/processed_X.csv``."""
    return F.regexp_replace(path, r"([^/]*)\.log$", "processed_$1.csv")


def has_suffix(path: Column, suffix: str) -> Column:
    return path.endswith(suffix)
