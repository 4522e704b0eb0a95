"""Smart-home message processing: decoding, routing, daily reports and alerts.

All functions take DataFrames of raw messages (msg_offset, received_at,
value) or of decoded events, so the same code serves batch reads and
streams.  Repeated deliveries carry identical text; reports that count
each event once drop repeats by text before decoding, which also spares
the decoder work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from carelytics.functions.messages import decode_raw, normalised_room, typed_fields
from carelytics.operators.rolling import rolling
from carelytics.schemas import DATA_FIELDS, MESSAGE_KEYS

DECODED_COLUMNS = ["msg_offset", "sensor_id", "event_time", "room", *DATA_FIELDS]


def with_raw(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_raw", decode_raw(F.col("value")))


def decode(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the messages that are valid JSON objects."""
    raw = with_raw(messages)
    return (raw.where(F.col("_raw.reason").isNull())
            .select("msg_offset", *typed_fields(F.col("_raw")), *keep))


def malformed(messages: DataFrame) -> DataFrame:
    """Messages that are blank, not JSON, or JSON but not an object, with the reason."""
    raw = with_raw(messages)
    return (raw.where(F.col("_raw.reason").isNotNull())
            .select("msg_offset", "value", F.col("_raw.reason").alias("reason")))


def is_valid_json(messages: DataFrame) -> DataFrame:
    """Adds ``valid``: the text is exactly one JSON value (objects or not)."""
    raw = with_raw(messages)
    return raw.withColumn("valid", F.col("_raw.reason").isNull()
                          | (F.col("_raw.reason") == "not_object")).drop("_raw")


def encode(events: DataFrame) -> DataFrame:
    """Decoded events back to JSON message bytes (null fields are left out)."""
    data = F.struct(*[F.col(k) for k in DATA_FIELDS])
    ts = F.date_format(F.col("event_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    doc = F.to_json(F.struct(F.col("sensor_id"), ts.alias("timestamp"), F.col("room"),
                             data.alias("data")))
    # to_json quotes NaN and infinite numbers, and quoted ones would be read as text
    numbers = "|".join(k for k, v in DATA_FIELDS.items() if isinstance(v, DoubleType))
    doc = F.regexp_replace(doc, f'([{{,]"(?:{numbers})":)"(NaN|-?Infinity)"', "$1$2")
    return events.select("msg_offset", F.encode(doc, "UTF-8").alias("value"))


def unique_deliveries(messages: DataFrame) -> DataFrame:
    """One message per distinct text: repeated deliveries count once."""
    return messages.dropDuplicates(["value"])


def events_once(messages: DataFrame) -> DataFrame:
    """Decoded events with a time, each repeated delivery counted once."""
    return decode(unique_deliveries(messages)).where(F.col("event_time").isNotNull())


def energy_by_device(events: DataFrame) -> DataFrame:
    power = F.col("power_usage")
    return (events.where(power.isNotNull() & ~F.isnan(power))
            .groupBy("device", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum(power).alias("total_power"),
                 F.avg(power).alias("avg_power"), F.max(power).alias("max_power")))


def room_daily_activity(events: DataFrame) -> DataFrame:
    return (events.withColumn("room", normalised_room(F.col("room")))
            .where(F.col("room").isNotNull())
            .groupBy("room", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("motion_detected")).alias("motion_events"),
                 F.coalesce(F.sum("motion_count"), F.lit(0)).cast("bigint")
                 .alias("motion_count_total"),
                 F.count_if(F.col("door_open")).alias("door_openings"),
                 F.count_if(F.col("window_open")).alias("window_openings"),
                 F.count_if(F.col("leak_detected")).alias("leak_events")))


def leak_alerts(events: DataFrame) -> DataFrame:
    level = F.col("leak_level")
    rank = F.when(level == "major", 2).when(level == "minor", 1)
    return (events.where(F.col("leak_detected") & F.col("sensor_id").isNotNull())
            .groupBy("sensor_id", F.to_date("event_time").alias("day"))
            .agg(F.min("event_time").alias("first_detected"),
                 F.count(F.lit(1)).alias("detections"), F.max(rank).alias("_worst"))
            .withColumn("worst_level", F.when(F.col("_worst") == 2, "major")
                        .when(F.col("_worst") == 1, "minor"))
            .drop("_worst"))


def gaps_between(signs: DataFrame, key: str, min_gap_seconds: int) -> DataFrame:
    """Stretches longer than ``min_gap`` between consecutive times ``t`` of each key.

    The earlier time comes from a blocked one-row rolling frame, so a key with
    most of the signs is still spread over tasks.
    """
    framed = rolling(signs.select(key, "t").distinct(), [key], ["t"], [("_prev", "min", "t")],
                     preceding=1, following=0, frame_count="_rows")
    gap = F.unix_micros(F.col("t").cast("timestamp")) - F.unix_micros(F.col("_prev").cast("timestamp"))
    return (framed.where((F.col("_rows") == 2) & (gap > F.lit(min_gap_seconds * 1_000_000)))
            .select(key, F.col("_prev").cast("timestamp").alias("gap_start"),
                    F.col("t").cast("timestamp").alias("gap_end"),
                    (gap / F.lit(3_600_000_000.0)).alias("gap_hours")))


def motions(events: DataFrame) -> DataFrame:
    """Sensor and time ``t`` of every detected motion."""
    return (events.where(F.col("motion_detected") & F.col("sensor_id").isNotNull())
            .select("sensor_id", F.col("event_time").cast("timestamp_ntz").alias("t")).distinct())


def inactivity_gaps(events: DataFrame, min_gap_seconds: int = 6 * 3600) -> DataFrame:
    """Stretches longer than ``min_gap`` between consecutive detected motions per sensor."""
    return gaps_between(motions(events), "sensor_id", min_gap_seconds)


def residents_of(register: DataFrame) -> DataFrame:
    """Each sensor with everyone who lives in a home where it is fitted."""
    sensors = register.where("sensor_id IS NOT NULL").select("home_id", "sensor_id").distinct()
    people = register.where("subject_id IS NOT NULL").select("home_id", "subject_id").distinct()
    return sensors.join(people, "home_id").select("sensor_id", "subject_id").distinct()


def last_motions(anomalies: DataFrame, events: DataFrame, register: DataFrame) -> DataFrame:
    """For each anomaly of a registered resident, where motion was last detected at home.

    ``anomalies`` has ``subject_id`` and ``timestamp`` (UTC) and may repeat.  Of
    motions at the same time the one delivered last counts, then the smaller
    home.  Readings and motions meet day by day; from earlier days only the last
    motion of each is carried on, so no task holds all motions of a home.
    """
    people = register.where("subject_id IS NOT NULL").select("home_id", "subject_id").distinct()
    sensors = register.where("sensor_id IS NOT NULL").select("home_id", "sensor_id").distinct()
    seen = (events.where("motion_detected AND event_time IS NOT NULL AND room IS NOT NULL")
            .join(sensors, "sensor_id").join(people, "home_id")
            .select("subject_id", F.col("event_time").alias("t"), F.struct(
                F.col("event_time").alias("last_motion"), "msg_offset", (-F.col("home_id")).alias("home"), "sensor_id",
                normalised_room(F.col("room")).alias("room")).alias("motion")))
    asked = (anomalies.select("subject_id", "timestamp").distinct().join(people.select("subject_id").distinct(), "subject_id", "left_semi")
             .select("subject_id", F.col("timestamp").cast("timestamp").alias("t"), "timestamp"))
    both = seen.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("t"))

    earlier_days = Window.partitionBy("subject_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("subject_id", "day").agg(F.max("motion").alias("motion"))
               .select("subject_id", "day", F.max("motion").over(earlier_days).alias("carried")))
    so_far = Window.partitionBy("subject_id", "day").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (both.withColumn("motion", F.max("motion").over(so_far)).where("timestamp IS NOT NULL")
             .join(carried, ["subject_id", "day"]).withColumn("motion", F.coalesce("motion", "carried")))
    elapsed = F.unix_micros("t") - F.unix_micros("motion.last_motion")
    return found.select("subject_id", "timestamp", (-F.col("motion.home")).alias("home_id"), "motion.sensor_id", "motion.room",
                        "motion.last_motion", (elapsed / 60_000_000).alias("minutes_since"))


def silence_gaps(events: DataFrame, readings: DataFrame, register: DataFrame, min_gap_seconds: int = 12 * 3600) -> DataFrame:
    """Stretches in which a resident neither moves with the wearable nor is detected at home.

    ``readings`` are fact rows; activities 4 to 12 are movements.  Everyone in a
    home shares the motions detected there.
    """
    people = register.where("subject_id IS NOT NULL").select("subject_id").distinct()
    worn = (readings.where(F.col("activity_id").between(4, 12)).select("subject_id", F.col("timestamp").alias("t")).distinct()
            .join(people, "subject_id", "left_semi"))
    seen = motions(events).join(residents_of(register), "sensor_id").select("subject_id", "t")
    return gaps_between(worn.unionByName(seen), "subject_id", min_gap_seconds)


def alert_feed(leaks: DataFrame, silences: DataFrame, register: DataFrame, viewers: DataFrame) -> DataFrame:
    """One row for each alert, resident concerned and viewer who may see that resident."""
    alerts = (leaks.join(residents_of(register), "sensor_id")
              .select("subject_id", F.lit("water_leak").alias("kind"), F.col("first_detected").alias("alert_time"), "sensor_id")
              .union(silences.select("subject_id", F.lit("resident_silence"), "gap_start", F.lit(None).cast("string"))))
    granted = viewers.select("viewer_id", "viewer_role", "subject_id").distinct()
    return alerts.join(granted, "subject_id").select("viewer_id", "viewer_role", "subject_id", "kind", "alert_time", "sensor_id")


def late_event_report(messages: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC day of event time: deliveries, late deliveries and the longest delay."""
    events = decode(messages, keep=("received_at",)).where(F.col("event_time").isNotNull())
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (events.groupBy(F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(delay_us > F.lit(late_after_seconds * 1_000_000)).alias("late_messages"),
                 F.max(delay_us).alias("_max_us"))
            .withColumn("max_delay_seconds", F.expr("_max_us div 1000000"))
            .drop("_max_us"))


def distinct_sensors_per_room(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sensors per room and day from mergeable HyperLogLog++ sketches."""
    return (events.where(F.col("room").isNotNull() & F.col("sensor_id").isNotNull())
            .withColumn("room", normalised_room(F.col("room")))
            .groupBy("room", F.to_date("event_time").alias("day"))
            .agg(F.approx_count_distinct("sensor_id", rsd).alias("sensors")))


def schema_drift(messages: DataFrame) -> DataFrame:
    """Unknown keys and missing documented keys of message objects, every delivery counted."""
    raw = with_raw(messages).where(F.col("_raw.reason").isNull())
    known_top = F.array(*[F.lit(k) for k in MESSAGE_KEYS])
    known_data = F.array(*[F.lit(k) for k in DATA_FIELDS])
    unknown_top = F.transform(F.filter(F.col("_raw.top_keys"),
                                       lambda k: ~F.array_contains(known_top, k)),
                              lambda k: F.struct(k.alias("field_path"), F.lit("unknown").alias("kind")))
    unknown_data = F.transform(F.filter(F.col("_raw.data_keys"),
                                        lambda k: ~F.array_contains(known_data, k)),
                               lambda k: F.struct(F.concat(F.lit("data."), k).alias("field_path"),
                                                  F.lit("unknown").alias("kind")))
    missing = F.transform(F.filter(known_top, lambda k: ~F.array_contains(F.col("_raw.top_keys"), k)),
                          lambda k: F.struct(k.alias("field_path"), F.lit("missing").alias("kind")))
    findings = raw.select("msg_offset", F.explode(
        F.array_union(F.array_union(unknown_top, unknown_data), missing)).alias("f"))
    return (findings.groupBy("f.field_path", "f.kind")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("msg_offset").alias("first_offset")))


def room_climate_hourly(events: DataFrame) -> DataFrame:
    """Hourly temperature statistics and mean humidity per normalised room."""
    temp, hum = F.col("temperature"), F.col("humidity")
    valid_t = temp.isNotNull() & ~F.isnan(temp)
    valid_h = hum.isNotNull() & ~F.isnan(hum)
    t = F.when(valid_t, temp)
    return (events.withColumn("room", normalised_room(F.col("room")))
            .where(F.col("room").isNotNull() & (valid_t | valid_h))
            .groupBy("room", F.date_trunc("hour", "event_time").alias("hour_start"))
            .agg(F.count(t).alias("temperature_readings"), F.avg(t).alias("avg_temperature"),
                 F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
                 F.avg(F.when(valid_h, hum)).alias("avg_humidity")))


def latest_state(events: DataFrame) -> DataFrame:
    """Each sensor's reading with the latest event time (ties: the largest offset)."""
    fields = [c for c in DECODED_COLUMNS if c not in ("sensor_id",)]
    latest = F.max(F.struct("event_time", "msg_offset", *[c for c in fields
                                                          if c not in ("event_time", "msg_offset")]))
    return (events.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("sensor_id").agg(latest.alias("s"))
            .select("sensor_id", "s.*").select(*STATE_COLUMNS))


STATE_COLUMNS = ["sensor_id", "event_time", "msg_offset", "room", *DATA_FIELDS]


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per (sensor, event time): the delivery with the smallest offset."""
    first = F.min(F.struct("msg_offset", "received_at"))
    return (events.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("sensor_id", "event_time").agg(first.alias("f"))
            .select("f.msg_offset", "sensor_id", "event_time", "f.received_at"))
