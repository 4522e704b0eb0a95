"""Tables exchanged as files: comma-separated recordings, and exports that lose nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from carelytics.functions.paths import last_component, subject_from_name

# Every field with the comma before it; a quoted one may hold commas and doubled quotes.
_FIELD = r'(?s),("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'

CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "enforceSchema": "false",
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Spark's reader takes a quoted empty text for a missing one unless it stands for something else.
_EMPTY = "\u0001empty\u0001"
FORMATS = {"csv": CSV_OPTIONS, "parquet": {}}


def split_fields(line: Column) -> Column:
    """Fields of one comma-separated line, without their quotes; a final carriage return is ignored."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.regexp_replace(line, r"\r\z", "")), F.lit(_FIELD), F.lit(1))
    return F.transform(fields, lambda x: F.when(x.rlike(r'(?s)^".*"\z'), F.replace(
        F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))


def processed_recordings(lines: DataFrame) -> DataFrame:
    """Lines of processed recordings with their fields by name.

    ``lines`` has ``path``, ``line_no`` and ``line``; line 0 of a path is its
    header.  Files count by name: 'processed_*.csv' or '*_processed.csv' with a
    subject number.  Returns ``path``, ``line_no``, ``line``, ``subject_id``,
    ``names`` and ``fields``; use ``field`` to read one.
    """
    name = last_component(F.col("path"))
    ours = lines.withColumn("subject_id", subject_from_name(F.col("path"))).where(
        F.col("subject_id").isNotNull() & name.endswith(".csv") & (name.startswith("processed_") | name.endswith("_processed.csv")))
    headers = ours.where("line_no = 0").select("path", split_fields(F.col("line")).alias("names"))
    return (ours.where("line_no > 0").join(headers, "path", "left")
            .select("path", "line_no", "line", "subject_id", "names", split_fields(F.col("line")).alias("fields")))


def field(name: str) -> Column:
    """The field under a header, null where the header or the field is missing."""
    return F.get("fields", F.nullif(F.array_position("names", F.lit(name)), F.lit(0)).cast("int") - 1)


def write_table(df: DataFrame, path: str, kind: str = "csv") -> None:
    df.write.mode("overwrite").options(**FORMATS[kind]).format(kind).save(path)


def read_back(spark: SparkSession, path: str, schema: StructType, kind: str = "csv") -> DataFrame:
    """A table that ``write_table`` wrote, with its own column names and types."""
    reader = spark.read.schema(schema).options(**FORMATS[kind]).format(kind)
    if kind != "csv":
        return reader.load(path)
    texts = [f.name for f in schema if f.dataType == StringType()]
    return reader.option("emptyValue", _EMPTY).load(path).replace({_EMPTY: ""}, subset=texts or None)
