"""Input tables and their declared schemas.

Each table lives as ``<base_dir>/<name>.parquet``. Schemas are declared so a
job never depends on inference, and so that a missing optional column shows
up as an error at read time rather than as a wrong answer later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

ARCHIVE_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "stations": T.StructType([
        T.StructField("station_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    "wide_lines": ARCHIVE_LINES,
    "parallel_lines": ARCHIVE_LINES,
    "station_lists": ARCHIVE_LINES,
    "readings": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("measure", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value_text", T.StringType()),
    ]),
    "places": T.StructType([
        T.StructField("place_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]),
    "place_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("place_id", T.LongType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
    ]),
    "zone_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("tz", T.StringType()),
    ]),
    "tz_zones": T.StructType([
        T.StructField("zone_id", T.LongType()),
        T.StructField("tz", T.StringType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
