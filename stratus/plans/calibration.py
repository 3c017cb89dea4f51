"""Jobs that hold the archive against the live feed where both cover the same hours.

``parallel_lines`` are archive files kept while the feed was already running.
They show how a station's two instruments differ, and which station a column
belongs to when several share its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.parsing import NUMERIC_MEASURES, trim_ws
from stratus.operators import binding
from stratus.operators import feed as feed_ops
from stratus.operators.joins import join_dimension
from stratus.plans.archive import ARCHIVE_CELLS_CTE, ws_chars_sql
from stratus.plans.common import clean_readings, plausible, table
from stratus.plans.feed import FEED_CHECKED_CTE, feed_latest_values, valid_deliveries
from stratus.plans.unified import (
    CLEAN_CELLS_SQL,
    FEED_HOURLY_CTE,
    FIRST_OF_HOUR_SQL,
    feed_hourly,
    first_of_hour,
)
from stratus.sources import archive


def differences(kept: DataFrame, sent: DataFrame) -> DataFrame:
    """How hourly archive and feed values differ, per station and measure with a common hour.

    Each common hour weighs the same. The median difference is the offset that
    stray values don't move.
    """
    keys = ["station_id", "measure"]
    both = kept.join(sent.select(*keys, "hour_start", F.col("value").alias("feed")), [*keys, "hour_start"])
    diff = F.col("feed") - F.col("value")
    return both.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hours"), F.avg("value").alias("archive_mean"),
        F.avg("feed").alias("feed_mean"), F.avg(diff).alias("mean_diff"),
        F.median(diff).alias("median_diff"), F.stddev_samp(diff).alias("std_diff"))


def archive_feed_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and measure, how feed and archive differ in the hours both cover."""
    kept = first_of_hour(clean_readings(spark, base_dir, lines="parallel_lines"), ["station_id", "measure"])
    return differences(kept, feed_hourly(feed_latest_values(spark, base_dir)))


def _block() -> F.Column:
    """What a block's files have in common: their name after the last underscore."""
    return F.substring_index("file_name", "_", -1)


def name_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per block and name shared by several stations: the one whose feed the column follows.

    It is the station with the smallest mean difference in temperature over the
    common hours, then the smallest id. Without a common hour a name has no owner.
    """
    stations = table(spark, base_dir, "stations")
    shared = binding.station_name_index(stations).where(F.col("stations") > 1).select("city")
    namesakes = stations.select("station_id", trim_ws("city").alias("city")).join(shared, "city")

    lines = archive.restrict_measures(table(spark, base_dir, "parallel_lines"), ["temperature"])
    columns = archive.header_columns(lines).join(shared, "city", "left_semi")
    cells = plausible(archive.unpivot_with_columns(archive.data_lines(lines), columns))
    column_hours = first_of_hour(cells.withColumn("block", _block()), ["block", "city"])

    sent = valid_deliveries(spark, base_dir).where(F.col("measure") == "temperature")
    sent = join_dimension(sent, namesakes.select("station_id"), "station_id", "left_semi")
    feed_hours = feed_hourly(feed_ops.latest_values(sent)).select(
        "station_id", "hour_start", F.col("value").alias("feed"))

    pairs = join_dimension(column_hours, namesakes, "city").join(
        feed_hours, ["station_id", "hour_start"])
    distances = pairs.groupBy("block", "city", "station_id").agg(
        F.avg(F.abs(F.col("value") - F.col("feed"))).alias("distance"))
    return distances.groupBy("block", "city").agg(
        F.min_by("station_id", F.struct("distance", "station_id")).alias("station_id"))


def recovered_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive readings under a shared name, given to the station that owns it in their block."""
    lines = archive.restrict_measures(table(spark, base_dir, "wide_lines"), NUMERIC_MEASURES)
    columns = archive.header_columns(lines).withColumn("block", _block()).join(
        name_owners(spark, base_dir), ["block", "city"])
    cells = archive.unpivot_with_columns(archive.data_lines(lines), columns, ["station_id"])
    return cells.where(F.col("value").isNotNull()).select(
        "file_name", "line_no", "col_no", "station_id", "ts_utc", "measure", "value")


# Reference SQL (DuckDB dialect) for the comparisons.
PARALLEL_CELLS_CTE = ARCHIVE_CELLS_CTE.replace("wide_lines", "parallel_lines")

ARCHIVE_FEED_OVERLAP_SQL = f"""WITH {PARALLEL_CELLS_CTE}, {FEED_CHECKED_CTE}, {FEED_HOURLY_CTE},
kept AS (
  SELECT station_id, measure, date_trunc('hour', ts_utc) AS hour_start,
         {FIRST_OF_HOUR_SQL} AS value
  FROM ({CLEAN_CELLS_SQL.format(cells='bound')}) GROUP BY 1, 2, 3
)
SELECT k.station_id, k.measure, count(*) AS hours, avg(k.value) AS archive_mean,
       avg(f.value) AS feed_mean, avg(f.value - k.value) AS mean_diff,
       median(f.value - k.value) AS median_diff, stddev_samp(f.value - k.value) AS std_diff
FROM kept k JOIN feed_part f USING (station_id, measure, hour_start) GROUP BY 1, 2"""

RECOVERED_OBSERVATIONS_SQL = f"""WITH {ARCHIVE_CELLS_CTE}, {FEED_CHECKED_CTE}, {FEED_HOURLY_CTE},
parallel_cells AS (WITH {PARALLEL_CELLS_CTE} SELECT * FROM cells),
column_hours AS (
  SELECT split_part(file_name, '_', -1) AS block, city, date_trunc('hour', ts_utc) AS hour_start,
         {FIRST_OF_HOUR_SQL} AS value
  FROM ({CLEAN_CELLS_SQL.format(cells='parallel_cells')}) WHERE measure = 'temperature'
  GROUP BY 1, 2, 3
),
owners AS (
  SELECT block, h.city, s.station_id
  FROM column_hours h
  JOIN station_index i ON i.city = h.city AND i.n > 1
  JOIN stations s ON trim(s.city, {ws_chars_sql()}) = h.city
  JOIN feed_part f ON f.station_id = s.station_id AND f.measure = 'temperature'
                  AND f.hour_start = h.hour_start
  GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY block, h.city
                             ORDER BY avg(abs(h.value - f.value)), s.station_id) = 1
)
SELECT c.file_name, c.line_no, c.col_no, o.station_id, c.ts_utc, c.measure, c.value
FROM cells c JOIN owners o ON o.city = c.city AND o.block = split_part(c.file_name, '_', -1)
WHERE c.value IS NOT NULL"""
