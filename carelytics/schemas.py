"""Column names, schemas and fixed lookup values shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 wearable channels in the order they appear on a log line; the
# activity label is the 24th field.
CHANNELS = [
    "chest_acc_x", "chest_acc_y", "chest_acc_z",
    "ecg_1", "ecg_2",
    "ankle_acc_x", "ankle_acc_y", "ankle_acc_z",
    "ankle_gyro_x", "ankle_gyro_y", "ankle_gyro_z",
    "ankle_mag_x", "ankle_mag_y", "ankle_mag_z",
    "arm_acc_x", "arm_acc_y", "arm_acc_z",
    "arm_gyro_x", "arm_gyro_y", "arm_gyro_z",
    "arm_mag_x", "arm_mag_y", "arm_mag_z",
]
LABEL = "activity_label"

# The 11 channels kept in the fact table and used as model features, in
# fact-table order.
FACT_CHANNELS = [
    "chest_acc_x", "chest_acc_y", "chest_acc_z",
    "ecg_1", "ecg_2",
    "ankle_acc_x", "ankle_acc_y", "ankle_acc_z",
    "arm_acc_x", "arm_acc_y", "arm_acc_z",
]
FACT_COLUMNS = ["timestamp", "activity_id", *FACT_CHANNELS, "subject_id"]

# Which physical sensor (sensor_dim.sensor_id) produced each fact channel.
CHANNEL_SENSOR = {
    "chest_acc_x": 1, "chest_acc_y": 1, "chest_acc_z": 1,
    "ecg_1": 2, "ecg_2": 2,
    "ankle_acc_x": 3, "ankle_acc_y": 3, "ankle_acc_z": 3,
    "arm_acc_x": 6, "arm_acc_y": 6, "arm_acc_z": 6,
}

# Three statistics the cleaning jobs add to a standardised recording.
ROLLING_STATS = ["chest_acc_x_mean", "chest_acc_y_std", "ankle_gyro_z_max"]

RAW_LOG_SCHEMA = T.StructType(
    [T.StructField(c, T.FloatType(), True) for c in CHANNELS]
    + [T.StructField(LABEL, T.IntegerType(), True)]
)

FACT_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.TimestampNTZType(), True),
     T.StructField("activity_id", T.LongType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in FACT_CHANNELS]
    + [T.StructField("subject_id", T.LongType(), True)]
)

ANOMALY_SCHEMA = T.StructType([
    T.StructField("subject_id", T.LongType(), True),
    T.StructField("timestamp", T.TimestampNTZType(), True),
    T.StructField("is_anomaly", T.IntegerType(), True),
    T.StructField("anomaly_score", T.DoubleType(), True),
])

# Top-level keys of a smart-home message, and the fields its "data" object
# may carry, with their types.
MESSAGE_KEYS = ["sensor_id", "timestamp", "room", "data"]
DATA_FIELDS = {
    "temperature": T.DoubleType(),
    "humidity": T.DoubleType(),
    "motion_detected": T.BooleanType(),
    "motion_count": T.LongType(),
    "power_usage": T.DoubleType(),
    "device": T.StringType(),
    "door_open": T.BooleanType(),
    "window_open": T.BooleanType(),
    "leak_detected": T.BooleanType(),
    "leak_level": T.StringType(),
}

DECODED_EVENT_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType(), True),
     T.StructField("sensor_id", T.StringType(), True),
     T.StructField("event_time", T.TimestampType(), True),
     T.StructField("room", T.StringType(), True)]
    + [T.StructField(k, v, True) for k, v in DATA_FIELDS.items()]
)

# Topic the smart-home producer publishes to.
SMART_HOME_TOPIC = "smart_home_data"

# Warehouse table names.
FACT_TABLE = "activity_facts"
ANOMALY_TABLE = "activity_anomalies"
DIMENSIONS = ["subject_dim", "activity_dim", "sensor_dim", "anomaly_dim"]
