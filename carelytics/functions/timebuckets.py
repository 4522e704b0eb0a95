"""Time bucketing expressions for timestamps with or without a zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
          "day": 86_400_000_000}


def parse_duration(size: str | int) -> int:
    """'5 minutes', '1 hour', '30 seconds' or an int of seconds -> microseconds."""
    if isinstance(size, int):
        return size * 1_000_000
    amount, unit = size.split()
    unit = unit.lower().rstrip("s")
    return int(float(amount) * MICROS[unit])


def bucket_start(ts: Column, size: str | int, ntz: bool = True) -> Column:
    """Start of the bucket holding ``ts``: buckets of ``size`` counted from midnight."""
    size_us = parse_duration(size)
    if size_us == MICROS["minute"]:
        start = F.date_trunc("minute", ts)
    elif size_us == MICROS["hour"]:
        start = F.date_trunc("hour", ts)
    else:
        day = F.date_trunc("day", ts)
        offset = F.unix_micros(ts.cast("timestamp")) - F.unix_micros(day.cast("timestamp"))
        start = F.timestamp_add("MICROSECOND", offset - F.pmod(offset, F.lit(size_us)), day)
    return start.cast("timestamp_ntz") if ntz else start.cast("timestamp")
