"""A gapless hourly temperature record per station, from every source that has one.

Sources are ranked: the archive, archive columns recovered for stations that
share a name, files kept beside the feed, and the feed itself, shifted by how
much its instrument differs from the archive's. Short gaps are interpolated;
longer ones get what is typical of the hour in the days around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import within_limits
from stratus.functions.timefns import hours_between
from stratus.operators import feed as feed_ops
from stratus.operators.joins import join_dimension
from stratus.plans.calibration import (
    ARCHIVE_FEED_OVERLAP_SQL,
    PARALLEL_CELLS_CTE,
    RECOVERED_OBSERVATIONS_SQL,
    differences,
    recovered_observations,
)
from stratus.plans.common import clean_readings
from stratus.plans.feed import valid_deliveries
from stratus.plans.series import MAX_FILL_HOURS
from stratus.plans.unified import (
    CLEAN_CELLS_SQL,
    FIRST_OF_HOUR_SQL,
    UNIFIED_HOURLY_OBSERVATIONS_SQL,
    archive_hourly,
    feed_hourly,
    first_of_hour,
)
from stratus.session import materialise

MEASURE = "temperature"
#: Days before and after a missing hour that tell what is typical of it.
TYPICAL_DAYS = 15


def known_temperatures(spark: SparkSession, base_dir: str) -> DataFrame:
    """(station_id, hour_start, value, source): the best source's value of every hour that has one."""
    keys = ["station_id", "measure"]
    recovered = recovered_observations(spark, base_dir).where(
        (F.col("measure") == MEASURE) & within_limits("value", "measure"))
    parallel = materialise(first_of_hour(
        clean_readings(spark, base_dir, [MEASURE], lines="parallel_lines"), keys))
    sent = valid_deliveries(spark, base_dir).where(F.col("measure") == MEASURE)
    sent = materialise(feed_hourly(feed_ops.latest_values(sent)).select(*keys, "hour_start", "value"))
    offsets = differences(parallel, sent).select("station_id", "median_diff")
    calibrated = join_dimension(sent, offsets, "station_id", "left").withColumn(
        "value", F.col("value") - F.coalesce("median_diff", F.lit(0.0)))

    sources = {
        "archive": archive_hourly(spark, base_dir, [MEASURE]),
        "recovered": first_of_hour(recovered, keys),
        "parallel": parallel,
        "feed": calibrated,
    }
    ranked = [
        rows.select("station_id", "hour_start", F.struct(
            F.lit(rank).alias("rank"), "value", F.lit(source).alias("source")).alias("known"))
        for rank, (source, rows) in enumerate(sources.items())]
    return reduce(DataFrame.unionByName, ranked).groupBy("station_id", "hour_start").agg(
        F.min("known").alias("known")).select("station_id", "hour_start", "known.value", "known.source")


def without_gaps(known: DataFrame, max_hours: int = MAX_FILL_HOURS,
                 typical_days: int = TYPICAL_DAYS) -> DataFrame:
    """Add every missing hour between a station's first and last in (station_id, hour_start, value, source).

    Runs of at most ``max_hours`` are interpolated. An hour of a longer run gets
    the mean of the known values at its time of day on ``typical_days`` days
    before and after; without any, value and source are null. ``known`` has one
    row per station and hour, none with a null value.
    """
    in_time = Window.partitionBy("station_id").orderBy("hour_start")
    steps = known.select(
        "*", F.lead("value").over(in_time).alias("_next"),
        F.coalesce(hours_between("hour_start", F.lead("hour_start").over(in_time)), F.lit(1)).alias("_span"))
    hours = steps.select("*", F.explode(F.sequence(F.lit(0), F.col("_span") - 1)).alias("_k")).select(
        "station_id",
        (F.col("hour_start") + F.make_dt_interval(hours=F.col("_k"))).alias("hour_start"),
        F.when(F.col("_k") == 0, F.col("value")).alias("_known"),
        F.when(F.col("_k") == 0, F.col("source")).alias("_source"),
        F.when(F.col("_span") <= max_hours + 1,
               F.col("value") + (F.col("_next") - F.col("value")) * F.col("_k") / F.col("_span")
               ).alias("_between"))
    # Filled hours have no known value, so they don't count in the means of others.
    around = Window.partitionBy("station_id", F.hour("hour_start")).orderBy(
        F.unix_date(F.to_date("hour_start"))).rangeBetween(-typical_days, typical_days)
    typical = F.avg("_known").over(around)
    return hours.withColumn("_typical", typical).select(
        "station_id", "hour_start", F.coalesce("_known", "_between", "_typical").alias("value"),
        F.coalesce("_source", F.when(F.col("_between").isNotNull(), F.lit("interpolated")),
                   F.when(F.col("_typical").isNotNull(), F.lit("typical"))).alias("source"))


def complete_hourly_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station's temperature at every hour from its first to its last, and where it is from."""
    return without_gaps(known_temperatures(spark, base_dir))


# Reference SQL (DuckDB dialect): each missing hour looks for its own neighbours.
COMPLETE_HOURLY_TEMPERATURE_SQL = f"""
WITH unified AS ({UNIFIED_HOURLY_OBSERVATIONS_SQL}),
recovered AS ({RECOVERED_OBSERVATIONS_SQL}),
overlap AS ({ARCHIVE_FEED_OVERLAP_SQL}),
parallel AS (
  WITH {PARALLEL_CELLS_CTE}
  SELECT station_id, date_trunc('hour', ts_utc) AS hour_start, {FIRST_OF_HOUR_SQL} AS value
  FROM ({CLEAN_CELLS_SQL.format(cells='bound')}) WHERE measure = 'temperature' GROUP BY 1, 2
),
ranked AS (
  SELECT 0 AS rank, station_id, hour_start, value, source FROM unified
  WHERE measure = 'temperature' AND source = 'archive'
  UNION ALL
  SELECT 1, station_id, date_trunc('hour', ts_utc), {FIRST_OF_HOUR_SQL}, 'recovered' FROM recovered
  WHERE measure = 'temperature' AND value BETWEEN 220 AND 330 GROUP BY ALL
  UNION ALL
  SELECT 2, station_id, hour_start, value, 'parallel' FROM parallel
  UNION ALL
  SELECT 3, u.station_id, u.hour_start, u.value - coalesce(o.median_diff, 0), 'feed'
  FROM unified u LEFT JOIN overlap o USING (station_id, measure)
  WHERE u.measure = 'temperature' AND u.source = 'feed'
),
known AS MATERIALIZED (
  SELECT station_id, hour_start, arg_min(value, rank) AS value, arg_min(source, rank) AS source
  FROM ranked GROUP BY 1, 2
),
hours AS (
  SELECT station_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM known GROUP BY 1
),
gaps AS (
  SELECT h.*, a.hour_start AS t0, a.value AS v0, b.hour_start AS t1, b.value AS v1
  FROM (SELECT * FROM hours ANTI JOIN known USING (station_id, hour_start)) h
  ASOF JOIN known a ON a.station_id = h.station_id AND a.hour_start <= h.hour_start
  ASOF JOIN known b ON b.station_id = h.station_id AND b.hour_start >= h.hour_start
),
typical AS (
  SELECT g.station_id, g.hour_start, avg(k.value) AS value
  FROM gaps g, generate_series(-{TYPICAL_DAYS}, {TYPICAL_DAYS}) AS d(days)
  JOIN known k ON k.station_id = g.station_id AND k.hour_start = g.hour_start + to_days(CAST(d.days AS INTEGER))
  GROUP BY 1, 2
)
SELECT * FROM known
UNION ALL
SELECT g.station_id, g.hour_start,
       CASE WHEN short THEN v0 + (v1 - v0) * date_diff('hour', t0, g.hour_start) / date_diff('hour', t0, t1)
            ELSE t.value END,
       CASE WHEN short THEN 'interpolated' WHEN t.value IS NOT NULL THEN 'typical' END
FROM (SELECT *, date_diff('hour', t0, t1) <= {MAX_FILL_HOURS + 1} AS short FROM gaps) g
LEFT JOIN typical t USING (station_id, hour_start)"""
