"""Forecasts from analogues: earlier days with similar weather, and what followed them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.parsing import NUMERIC_MEASURES
from stratus.plans.unified import UNIFIED_HOURLY_OBSERVATIONS_SQL, unified_hourly_observations
from stratus.session import materialise

ANALOGUES = 5
#: Days whose analogues one task looks for; it also holds all earlier days of the station.
BLOCK_DAYS = 1000


def complete_days(hourly: DataFrame) -> DataFrame:
    """(station_id, day, mean, weather) of days with every hour of every numeric measure.

    ``weather`` has the values by measure and hour, in units of the standard
    deviation that the station's complete days have in that measure; a measure
    that never changes gives zeros. ``mean`` is the day's mean temperature.
    """
    measures = sorted(NUMERIC_MEASURES)
    # One row per hour with all its measures moves less than one row per value.
    hours = hourly.groupBy("station_id", "hour_start").agg(
        *[F.min(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in measures]
    ).dropna(subset=measures)
    days = materialise(hours.groupBy("station_id", F.to_date("hour_start").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct(F.hour("hour_start").alias("hour"), *measures))).alias("hours"),
        F.avg("temperature").alias("mean"),
    ).where(F.size("hours") == 24))
    spreads = days.select("station_id", F.inline("hours")).groupBy("station_id").agg(
        *[F.stddev_samp(m).alias(f"{m}_spread") for m in measures])

    def in_spreads(measure: str) -> F.Column:
        spread = F.col(f"{measure}_spread")
        return F.transform("hours", lambda h: F.when(spread > 0, h[measure] / spread).otherwise(0.0))

    return days.join(spreads, "station_id").select(
        "station_id", "day", "mean", F.concat(*[in_spreads(m) for m in measures]).alias("weather"))


def nearest_earlier(weather: np.ndarray, followed: np.ndarray, first: int, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each day from ``first`` on, its ``k`` nearest earlier days that are ``followed``.

    Days are in order of time; equally near ones are taken from the earliest on.
    A day with fewer such days is left out.
    """
    for day in range(first, len(weather)):
        earlier = np.flatnonzero(followed[:day])
        if len(earlier) >= k:
            distances = np.square(weather[earlier] - weather[day]).sum(axis=1)
            yield day, earlier[np.argsort(distances, kind="stable")[:k]]


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("day")
        days = table.column("day").to_numpy().astype("datetime64[D]")
        means = table.column("mean").to_numpy()
        asked = table.column("asked").to_numpy()
        weather = np.stack(table.column("weather").to_numpy())
        followed = table.column("next_mean").is_valid().to_numpy()
        changes = table.column("next_mean").to_numpy() - means
        found = list(nearest_earlier(weather, followed, int(np.argmax(asked)), k))
        rows = np.array([day for day, _ in found], dtype=np.int64)
        nearest = np.array([near for _, near in found], dtype=np.int64).reshape(-1, k)
        return pa.table({
            "station_id": table.column("station_id").take(pa.array(rows)),
            "day": pa.array(days[rows]),
            "analogues": pa.ListArray.from_arrays(
                pa.array(np.arange(len(rows) + 1, dtype=np.int32) * k), pa.array(days[nearest.reshape(-1)])),
            "forecast": pa.array(means[rows] + changes[nearest].mean(axis=1)),
            "observed": table.column("next_mean").take(pa.array(rows)),
        })

    return search


def analogues_of(days: DataFrame, k: int = ANALOGUES, block_days: int = BLOCK_DAYS) -> DataFrame:
    """The ``k`` most similar earlier days of every complete day, and the forecast they give.

    An analogue must be followed by a complete day. The forecast is the day's
    mean temperature plus the mean change after its analogues; ``observed`` is
    what came, null unless the next day is complete. Days are searched in blocks
    by date, each with the station's days before it, so that a station with a
    long record is shared by several tasks.
    """
    following = days.select("station_id", F.date_sub("day", 1).alias("day"), F.col("mean").alias("next_mean"))
    block = F.floor(F.unix_date("day") / block_days)
    days = days.join(following, ["station_id", "day"], "left").withColumn("own", block)
    blocks = days.select("station_id", F.col("own").alias("block")).distinct()
    dealt = days.join(blocks, "station_id").where("own <= block").select(
        "station_id", "block", "day", "mean", "next_mean", "weather",
        (F.col("own") == F.col("block")).alias("asked"))
    return dealt.groupBy("station_id", "block").applyInArrow(
        _search(k),
        "station_id long, day date, analogues array<date>, forecast double, observed double")


def analogue_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station's complete days with their five closest analogues and next-day forecast."""
    return analogues_of(complete_days(unified_hourly_observations(spark, base_dir)))


# Reference SQL (DuckDB dialect): all pairs of a station's days.
ANALOGUE_DAYS_SQL = f"""
WITH hourly AS MATERIALIZED (
  SELECT *, CAST(hour_start AS DATE) AS day FROM ({UNIFIED_HOURLY_OBSERVATIONS_SQL})),
days AS MATERIALIZED (
  SELECT station_id, day, avg(value) FILTER (measure = 'temperature') AS mean
  FROM hourly GROUP BY 1, 2 HAVING count(*) = 72
),
spreads AS (
  SELECT station_id, measure, stddev_samp(value) AS spread
  FROM hourly SEMI JOIN days USING (station_id, day) GROUP BY 1, 2
),
weather AS MATERIALIZED (
  SELECT station_id, day, list(CASE WHEN spread > 0 THEN value / spread ELSE 0 END
                               ORDER BY measure, hour_start) AS weather
  FROM hourly SEMI JOIN days USING (station_id, day) JOIN spreads USING (station_id, measure)
  GROUP BY 1, 2
),
followed AS (
  SELECT w.*, d.mean, n.mean AS next_mean
  FROM weather w JOIN days d USING (station_id, day)
  LEFT JOIN days n ON n.station_id = w.station_id AND n.day = w.day + 1
),
near AS (
  SELECT a.station_id, a.day, a.mean, a.next_mean, b.day AS analogue, b.next_mean - b.mean AS change,
         row_number() OVER (PARTITION BY a.station_id, a.day
                            ORDER BY list_distance(a.weather, b.weather), b.day) AS rank
  FROM followed a JOIN followed b ON b.station_id = a.station_id AND b.day < a.day
  WHERE b.next_mean IS NOT NULL
)
SELECT station_id, day, list(analogue ORDER BY rank) AS analogues,
       any_value(mean) + avg(change) AS forecast, any_value(next_mean) AS observed
FROM near WHERE rank <= {ANALOGUES} GROUP BY 1, 2 HAVING count(*) = {ANALOGUES}"""
