"""One rule for reading timestamp texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
LOCAL_TIME = rf"^{_LOCAL})?\z"
INSTANT = rf"^{_LOCAL}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?\z"


def _whole_microseconds(text: Column) -> Column:
    return F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")


def parse_instant(text: Column) -> Column:
    """Time in UTC of 'YYYY-MM-DD', alone or with 'HH:MM:SS', a fraction and 'Z' or an offset.

    Without an offset the session's time zone counts, which the jobs set to UTC.
    Null for any other text and for times that don't exist.
    """
    return F.when(text.rlike(INSTANT), _whole_microseconds(text).try_cast("timestamp"))


def parse_local_time(text: Column) -> Column:
    """The same for times without a zone: a text with 'Z' or an offset is null."""
    return F.when(text.rlike(LOCAL_TIME), _whole_microseconds(text).try_cast("timestamp_ntz"))
