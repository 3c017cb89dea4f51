"""One hourly series per station and measure: the archive continued by the feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.parsing import NUMERIC_MEASURES, cleaned_number, trim_ws, within_limits
from stratus.functions.timefns import hour_start
from stratus.operators import binding, stats
from stratus.operators.joins import join_dimension
from stratus.plans.archive import (
    ARCHIVE_CELLS_CTE,
    CLEANED_VALUE_SQL,
    WITHIN_LIMITS_SQL,
    ws_chars_sql,
)
from stratus.plans.common import bound_readings, station_dim, table
from stratus.plans.feed import FEED_CHECKED_CTE, feed_ingest, valid_deliveries
from stratus.plans.geo import NEAREST_PLACE_CTE
from stratus.sources.archive import cell_order


def first_of_hour(cells: DataFrame, keys: list[str]) -> DataFrame:
    """One value per keys and UTC hour: the earliest, then the smallest file, line and column."""
    order = F.struct("ts_utc", "file_name", "line_no", "col_no")
    return cells.groupBy(*keys, hour_start("ts_utc").alias("hour_start")).agg(
        F.min_by("value", order).alias("value"))


def archive_hourly(spark: SparkSession, base_dir: str,
                   measures: Iterable[str] = NUMERIC_MEASURES) -> DataFrame:
    """Archive part: plausible values, one row per station, measure and hour.

    Values are chosen as in ``first_of_hour``. Lines are dealt by hour, so the
    cells are grouped where they are unpivoted.
    """
    cells = binding.bound_cells(table(spark, base_dir, "wide_lines"), table(spark, base_dir, "stations"),
                                measures, by_hour=True).withColumn(
        "value", cleaned_number("value", "cell", "measure"))
    # Implausible values are passed over here: a filter before would clean every cell again.
    usable = F.when(within_limits("value", "measure"), cell_order())
    return cells.groupBy("station_id", "measure", "hour_start").agg(
        F.min_by("value", usable).alias("value")).where(F.col("value").isNotNull()).select(
        "*", F.lit(1).cast("long").alias("readings"), F.lit("archive").alias("source"))


def feed_hourly(latest: DataFrame) -> DataFrame:
    """Feed part: latest values averaged per station, measure and hour."""
    numeric = latest.where(F.col("measure").isin(*NUMERIC_MEASURES))
    return numeric.groupBy("station_id", "measure",
                           hour_start("observed_at").alias("hour_start")).agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("readings")).withColumn(
        "source", F.lit("feed"))


def unify(archive_part: DataFrame, feed_part: DataFrame) -> DataFrame:
    """Archive rows win; feed rows fill the hours the archive lacks.

    Both parts are read once: they are unioned with a priority and each
    station, measure and hour keeps its highest-priority row.
    """
    keys = ["station_id", "measure", "hour_start"]
    cols = ["value", "readings"]
    both = archive_part.select(*keys, *cols, F.lit(0).alias("_prio")).unionByName(
        feed_part.select(*keys, *cols, F.lit(1).alias("_prio")))
    return both.groupBy(*keys).agg(
        *[F.min_by(c, "_prio").alias(c) for c in cols], F.min("_prio").alias("_prio")).select(
        *keys, *cols, F.when(F.col("_prio") == 0, "archive").otherwise("feed").alias("source"))


def unified_hourly_observations(spark: SparkSession, base_dir: str,
                                measures: Iterable[str] = NUMERIC_MEASURES) -> DataFrame:
    """Hourly values per station and measure from the archive, continued by the feed.

    Archive files of other measures than the given ones aren't read.
    """
    sent = valid_deliveries(spark, base_dir).where(F.col("measure").isin(*measures))
    # Dealt by hour like the archive, so neither part moves again.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = sent.withColumn("hour_start", hour_start("observed_at")).repartition(partitions, "hour_start")
    # The latest arrival counts, then the larger msg_id; unknown arrivals come first. Comparing
    # both at once, as a struct, would make Spark sort all messages.
    reading = ["station_id", "measure", "hour_start", "observed_at"]
    arrival = F.coalesce("received_at", F.lit("0001-01-01").cast("timestamp_ntz"))
    latest = sent.groupBy(*reading, "received_at").agg(F.max_by("value", "msg_id").alias("value")).groupBy(
        *reading).agg(F.max_by("value", arrival).alias("value"))
    means = latest.groupBy("station_id", "measure", "hour_start").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("readings"))
    return unify(archive_hourly(spark, base_dir, measures), means)


def continuous_country_monthly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-month statistics over the unified hourly series, each station-hour once."""
    unified = unified_hourly_observations(spark, base_dir)
    dim = station_dim(spark, base_dir, country=True).select("station_id", "country")
    rows = join_dimension(unified, dim, "station_id", "left")
    out = stats.monthly_stats(rows, ["measure", "country"], ts="hour_start")
    return out.withColumnRenamed("n", "hours")


def station_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: first and last archive and feed times, and valid feed messages."""
    cells = bound_readings(spark, base_dir, ["temperature", "pressure", "humidity",
                                             "weather_description"], with_value=False)
    usable = F.when(F.col("measure") == "weather_description",
                    F.col("cell").isNotNull() & (trim_ws("cell") != "")).otherwise(
        F.col("value").isNotNull())
    archive_times = cells.where(usable).groupBy("station_id").agg(
        F.min("ts_utc").alias("archive_first"), F.max("ts_utc").alias("archive_last"))
    feed_times = feed_ingest(spark, base_dir).groupBy("station_id").agg(
        F.min("observed_at").alias("feed_first"), F.max("observed_at").alias("feed_last"),
        F.countDistinct("msg_id").alias("feed_messages"))
    stations = table(spark, base_dir, "stations").select("station_id")
    out = stations.join(archive_times, "station_id", "left").join(feed_times, "station_id", "left")
    return out.select("station_id", "archive_first", "archive_last", "feed_first", "feed_last",
                      F.coalesce("feed_messages", F.lit(0)).cast("long").alias("feed_messages"))


# Reference SQL (DuckDB dialect) for the unified series.
CLEAN_CELLS_SQL = f"""
  SELECT * REPLACE (clean AS value) FROM (
    SELECT *, {CLEANED_VALUE_SQL.format(cell='cell', measure='measure')} AS clean
    FROM {{cells}} WHERE measure IN ('temperature', 'pressure', 'humidity'))
  WHERE {WITHIN_LIMITS_SQL.format(value='clean', measure='measure')}"""

FIRST_OF_HOUR_SQL = "first(value ORDER BY ts_utc, file_name, line_no, col_no)"

FEED_HOURLY_CTE = """
feed_part AS (
  SELECT station_id, measure, date_trunc('hour', observed_at) AS hour_start,
         avg(value) AS value, count(*) AS readings, 'feed' AS source
  FROM latest WHERE measure <> 'weather_description' GROUP BY 1, 2, 3
)"""

_UNIFIED_CTE = f"""{ARCHIVE_CELLS_CTE}, {FEED_CHECKED_CTE}, {FEED_HOURLY_CTE},
archive_part AS (
  SELECT station_id, measure, date_trunc('hour', ts_utc) AS hour_start,
         {FIRST_OF_HOUR_SQL} AS value, CAST(1 AS BIGINT) AS readings, 'archive' AS source
  FROM ({CLEAN_CELLS_SQL.format(cells='bound')}) GROUP BY 1, 2, 3
),
unified AS (
  SELECT * FROM archive_part
  UNION ALL
  SELECT f.* FROM feed_part f
  WHERE NOT EXISTS (SELECT 1 FROM archive_part a WHERE a.station_id = f.station_id
                    AND a.measure = f.measure AND a.hour_start = f.hour_start)
)"""

UNIFIED_HOURLY_OBSERVATIONS_SQL = f"WITH {_UNIFIED_CTE} SELECT * FROM unified"

CONTINUOUS_COUNTRY_MONTHLY_STATS_SQL = f"""WITH {_UNIFIED_CTE}, {NEAREST_PLACE_CTE}
SELECT u.measure, co.country, year(hour_start) AS year, month(hour_start) AS month,
       count(*) AS hours, min(value) AS min, max(value) AS max, avg(value) AS avg,
       stddev_samp(value) AS std
FROM unified u LEFT JOIN country_of co USING (station_id) GROUP BY ALL"""

STATION_ACTIVITY_SQL = f"""WITH {ARCHIVE_CELLS_CTE}, {FEED_CHECKED_CTE},
a AS (
  SELECT station_id, min(ts_utc) AS archive_first, max(ts_utc) AS archive_last FROM bound
  WHERE (measure = 'weather_description' AND trim(cell, {ws_chars_sql()}) <> '')
     OR (measure <> 'weather_description' AND value IS NOT NULL)
  GROUP BY 1
),
f AS (
  SELECT station_id, min(observed_at) AS feed_first, max(observed_at) AS feed_last,
         count(DISTINCT msg_id) AS feed_messages
  FROM valid GROUP BY 1
)
SELECT s.station_id, a.archive_first, a.archive_last, f.feed_first, f.feed_last,
       coalesce(f.feed_messages, 0) AS feed_messages
FROM stations s LEFT JOIN a USING (station_id) LEFT JOIN f USING (station_id)"""
