"""Decoding smart-home JSON messages.

A message is valid when its text, trimmed of white space, is exactly one
complete JSON value; bare ``NaN``, ``Infinity`` and ``-Infinity`` count as
numbers.  Spark's JSON functions disagree with that rule at the edges
(``from_json`` accepts single quotes and returns partial rows for broken
text, ``try_parse_json`` rejects ``NaN`` and accepts trailing text), so the
check and the field extraction run in one small Arrow-batched function.
It returns the raw field values only; typing (timestamps, NaN-preserving
doubles) and everything after it stays in Spark.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelytics.schemas import DATA_FIELDS

_DOUBLE_FIELDS = [k for k, v in DATA_FIELDS.items() if isinstance(v, T.DoubleType)]
_BOOL_FIELDS = [k for k, v in DATA_FIELDS.items() if isinstance(v, T.BooleanType)]
_STRING_FIELDS = [k for k, v in DATA_FIELDS.items() if isinstance(v, T.StringType)]
_LONG_FIELDS = [k for k, v in DATA_FIELDS.items() if isinstance(v, T.LongType)]

# Raw decoder output: doubles travel as text so that NaN is not turned into
# null on the way back from Python.
RAW_SCHEMA = T.StructType(
    [T.StructField("reason", T.StringType()),
     T.StructField("sensor_id", T.StringType()),
     T.StructField("timestamp_text", T.StringType()),
     T.StructField("room", T.StringType())]
    + [T.StructField(k, T.StringType() if k in _DOUBLE_FIELDS else v)
       for k, v in DATA_FIELDS.items()]
    + [T.StructField("top_keys", T.ArrayType(T.StringType())),
       T.StructField("data_keys", T.ArrayType(T.StringType()))]
)
_NAMES = [f.name for f in RAW_SCHEMA.fields]

ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1


def _number(v) -> str | None:
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    try:
        return repr(float(v))
    except OverflowError:
        return None


def _integer(v) -> int | None:
    if isinstance(v, bool):
        return None
    if isinstance(v, float) and math.isfinite(v) and v.is_integer():
        v = int(v)
    if isinstance(v, int) and INT64_MIN <= v <= INT64_MAX:
        return v
    return None


def decode_message(text: str | None) -> dict:
    """Classify one message and pull out its fields.

    ``reason`` is None for a decodable object, else 'blank', 'not_json' or
    'not_object'.
    """
    out = dict.fromkeys(_NAMES)
    stripped = (text or "").strip()
    if not stripped:
        out["reason"] = "blank"
        return out
    try:
        value = json.loads(stripped)
    except (ValueError, RecursionError):
        out["reason"] = "not_json"
        return out
    if not isinstance(value, dict):
        out["reason"] = "not_object"
        return out
    for key, name in (("sensor_id", "sensor_id"), ("timestamp", "timestamp_text"), ("room", "room")):
        v = value.get(key)
        out[name] = v if isinstance(v, str) else None
    data = value.get("data")
    out["top_keys"] = list(value.keys())
    out["data_keys"] = list(data.keys()) if isinstance(data, dict) else []
    if isinstance(data, dict):
        for k in _DOUBLE_FIELDS:
            out[k] = _number(data.get(k))
        for k in _LONG_FIELDS:
            out[k] = _integer(data.get(k))
        for k in _BOOL_FIELDS:
            v = data.get(k)
            out[k] = v if isinstance(v, bool) else None
        for k in _STRING_FIELDS:
            v = data.get(k)
            out[k] = v if isinstance(v, str) else None
    return out


@F.pandas_udf(RAW_SCHEMA)
def _decode_batch(values: pd.Series) -> pd.DataFrame:
    rows = [decode_message(v) for v in values]
    frame = pd.DataFrame(rows, columns=_NAMES)
    for k in _LONG_FIELDS:
        frame[k] = frame[k].astype("Int64")
    for k in _BOOL_FIELDS:
        frame[k] = frame[k].astype("boolean")
    return frame


# Spark copies a deterministic call into every filter and column that uses its
# result; marked otherwise, it runs once for each message.
_decode_once = _decode_batch.asNondeterministic()


def decode_raw(value: Column) -> Column:
    """Struct of the raw decoded fields of a message text (see ``RAW_SCHEMA``)."""
    return _decode_once(value)


def typed_fields(raw: Column) -> list[Column]:
    """Typed columns of a decoded message: sensor, UTC event time, room and data fields."""
    ts = raw["timestamp_text"]
    cols = [raw["sensor_id"].alias("sensor_id"),
            F.when(ts.rlike(ISO_INSTANT), ts.try_cast("timestamp")).alias("event_time"),
            raw["room"].alias("room")]
    for k, dtype in DATA_FIELDS.items():
        c = raw[k].try_cast("double") if k in _DOUBLE_FIELDS else raw[k]
        cols.append(c.cast(dtype).alias(k))
    return cols


def normalised_room(room: Column) -> Column:
    """Room name trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(room, r"^\s+|\s+$", ""))
