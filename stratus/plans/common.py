"""Shared inputs of the end-to-end jobs.

Jobs receive the folder holding the input tables; these helpers read the
tables and build the station-level dimensions (country and time zone) that
many questions attach to readings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.parsing import NUMERIC_MEASURES, cleaned_value, within_limits
from stratus.operators import binding
from stratus.sources.tables import load_table

#: Session setting that names a stored station dimension for jobs to join.
STATION_DIMENSION = "stratus.stationDimension"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return load_table(spark, base_dir, name)


def station_dim(spark: SparkSession, base_dir: str, country: bool = False,
                tz: bool = False) -> DataFrame:
    """station_id with trimmed ``station_city`` and optionally country and tz.

    Country and zone come from the stored dimension if the session setting
    ``stratus.stationDimension`` names one, and are derived otherwise.
    """
    stored = spark.conf.get(STATION_DIMENSION, None)
    if stored:
        return spark.read.parquet(stored).select(
            "station_id", F.col("city").alias("station_city"),
            *["country"] * country, *["tz"] * tz)
    stations = table(spark, base_dir, "stations")
    places = table(spark, base_dir, "places") if country else None
    zones = table(spark, base_dir, "tz_zones") if tz else None
    return binding.station_geo_dim(stations, places, zones)


def bound_readings(spark: SparkSession, base_dir: str,
                   measures: Iterable[str] = NUMERIC_MEASURES,
                   country: bool = False, tz: bool = False,
                   with_value: bool = True,
                   between: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Archive cells bound to stations, with the requested station attributes."""
    lines = table(spark, base_dir, "wide_lines")
    stations = table(spark, base_dir, "stations")
    attrs = station_dim(spark, base_dir, country, tz) if (country or tz) else None
    cells = binding.bound_cells(lines, stations, list(measures), attrs, between)
    if with_value:
        cells = cells.where(F.col("value").isNotNull())
    return cells


def plausible(cells: DataFrame) -> DataFrame:
    """Numeric cells with their decimal point repaired, where ``value`` is within the limits."""
    return cells.withColumn("value", cleaned_value("cell", "measure")).where(
        within_limits("value", "measure"))


def clean_readings(spark: SparkSession, base_dir: str,
                   measures: Iterable[str] = NUMERIC_MEASURES,
                   lines: str = "wide_lines") -> DataFrame:
    """Plausible archive values bound to stations, from the archive lines of one table."""
    return plausible(binding.bound_cells(table(spark, base_dir, lines),
                                         table(spark, base_dir, "stations"), list(measures)))
