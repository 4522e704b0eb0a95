"""SQL over the warehouse tables.

``run_sql`` registers the tables of a folder as temporary views under their
own names and runs a query with bound parameters, so values such as an
activity name are data and never become part of the SQL text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from carelytics.session import pin_utc

TABLES = ["raw_recordings", "log_lines", "activity_facts", "activity_anomalies", "subject_dim",
          "activity_dim", "sensor_dim", "anomaly_dim", "alert_settings", "viewer_access",
          "smart_home_messages"]


def register_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> list[str]:
    """Create a temporary view per table found in ``folder``; returns the view names."""
    pin_utc(spark)
    made = []
    for name in names or TABLES:
        path = f"{folder.rstrip('/')}/{name}.parquet"
        if names is None and not os.path.exists(path) and "://" not in path:
            continue
        spark.read.parquet(path).createOrReplaceTempView(name)
        made.append(name)
    return made


def run_sql(spark: SparkSession, folder: str, text: str, args: dict | None = None,
            tables: list[str] | None = None) -> DataFrame:
    """Run ``text`` (named parameters as ``:name``) over the tables of ``folder``."""
    register_tables(spark, folder, tables)
    return spark.sql(text, args=args or {})


SENSOR_PERFORMANCE_BY_NAME = """
SELECT f.timestamp, f.chest_acc_x, f.chest_acc_y, f.chest_acc_z
FROM (SELECT * FROM activity_facts) f
JOIN activity_dim a ON f.activity_id = a.activity_type_id
WHERE a.activity_name = :activity_name
"""
