"""Column expressions for numeric text and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction and
# exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_float_token(token: Column) -> Column:
    """Token -> nearest float; 'NaN' -> NaN; anything else -> null."""
    return (
        F.when(token == "NaN", F.lit(float("nan")).cast("float"))
        .when(token.rlike(DECIMAL_PATTERN), token.try_cast("float"))
    )


def parse_int_token(token: Column) -> Column:
    """Token -> int when it is a plain integer in range, else null."""
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("int"))


def is_missing(c: Column) -> Column:
    """Null or NaN (infinity is a value)."""
    return c.isNull() | F.isnan(c)


def is_infinite(c: Column) -> Column:
    return c.isin(float("inf"), float("-inf"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when den is 0 or null (a constant or single value)."""
    return F.when(den.isNull() | (den == 0), F.lit(0.0)).otherwise(num / den)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, fraction dropped."""
    return F.timestamp_diff("SECOND", start, end)
