"""The station list as CSV text: ``City,Latitude,Longitude``, one station a line.

Lists are published again and again, each edition in one or more files that end
in ``_<yyyy-MM-dd>.csv``. Their lines come from the raw-lines table or, with
``stratus.sources.files.read_archive_files``, from files on storage. Lines that
can't be used are kept aside with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import plain_decimal, trim_ws
from stratus.sources.archive import csv_fields
from stratus.sources.files import read_archive_files

#: Why a line gives no station, in the order of the checks.
REASONS = ("no_city", "bad_coordinate", "out_of_range", "ambiguous")


def edition_of(file_name: Column | str) -> Column:
    """The date at the end of a file's name, null if there is none."""
    return F.nullif(F.regexp_extract(file_name, r"_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$", 1),
                    F.lit("")).try_cast("date")


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Every line below a file's header, with its fields and the ``reason`` it can't be used.

    Adds edition, city, latitude, longitude and reason to the line's columns. A
    city with several positions in one edition is ambiguous on all its lines.
    """
    headers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    fields = lines.join(headers, ["file_name", "line_no"], "left_anti").select(
        "file_name", "line_no", "line", edition_of("file_name").alias("edition"),
        csv_fields(F.col("line")).alias("f"))

    def field(number: int) -> Column:
        return F.try_element_at("f", F.lit(number))

    parsed = fields.select(
        "file_name", "line_no", "line", "edition", trim_ws(field(1)).alias("city"),
        plain_decimal(field(2)).alias("latitude"), plain_decimal(field(3)).alias("longitude"))
    within = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    checked = parsed.withColumn(
        "reason", F.when(F.coalesce(F.col("city"), F.lit("")) == "", REASONS[0]).when(
            F.col("latitude").isNull() | F.col("longitude").isNull(), REASONS[1]).when(
            ~within, REASONS[2]))
    place = F.when(F.col("reason").isNull(), F.struct("latitude", "longitude"))
    listed = Window.partitionBy("edition", "city")
    several = F.min(place).over(listed) != F.max(place).over(listed)
    return checked.withColumn("several", several).withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("several"), REASONS[3]).otherwise(
            F.col("reason"))).drop("several")


def station_editions(lines: DataFrame) -> DataFrame:
    """(edition, city, latitude, longitude): each edition's stations, without repetitions.

    Files without a date in their name belong to no edition and are left out.
    """
    usable = parse_station_lines(lines).where(F.col("reason").isNull() & F.col("edition").isNotNull())
    return usable.groupBy("edition", "city").agg(
        F.min("latitude").alias("latitude"), F.min("longitude").alias("longitude"))


def quarantined_station_lines(lines: DataFrame) -> DataFrame:
    """The lines that give no station, each with the first reason."""
    return parse_station_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def read_station_file(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """The ``stations`` table from CSV files without editions: trimmed names, typed coordinates.

    A station's id follows from its name, so it stays the same when the list is
    loaded again. Repeated lines count once; a name with several positions keeps
    one row, and so one id, for each.
    """
    shared = F.coalesce(F.col("reason") == REASONS[3], F.lit(False))
    usable = parse_station_lines(read_archive_files(spark, path, pattern)).where(
        F.col("reason").isNull() | shared)
    station_id = F.when(shared, F.xxhash64("city", "latitude", "longitude")).otherwise(F.xxhash64("city"))
    return usable.select(station_id.alias("station_id"), "city", "latitude", "longitude").distinct()
