"""Monthly temperature maps on a regular one-degree grid."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.geo import EARTH_RADIUS_KM, haversine_km
from stratus.operators import stats
from stratus.plans.archive import ARCHIVE_CELLS_CTE
from stratus.plans.common import clean_readings, table
from stratus.plans.geo import haversine_sql
from stratus.plans.unified import CLEAN_CELLS_SQL

#: Stations up to this far from a cell's centre (km) count for the cell.
MAP_RADIUS_KM = 300.0
#: Nearer stations weigh as if they were this far away (km).
NEAREST_KM = 1.0


def cells_in_reach(points: DataFrame, radius_km: float = MAP_RADIUS_KM) -> DataFrame:
    """The one-degree cells whose centre lies within ``radius_km`` of each point.

    ``points`` has (station_id, latitude, longitude) in degrees. Each point
    names the cells of its own surroundings, so no point meets the whole grid.
    Returns station_id, lat, lon (the cell's centre) and distance_km.
    """
    reach = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-6
    sine = F.lit(math.sin(math.radians(reach)))
    # Near a pole the circle meets every meridian.
    side = F.when(F.abs("latitude") + reach < 90,
                  F.degrees(F.asin(sine / F.cos(F.radians("latitude"))))).otherwise(180.0)
    rows = F.sequence(F.greatest(F.floor(F.col("latitude") - reach), F.lit(-90)),
                      F.least(F.floor(F.col("latitude") + reach), F.lit(89)))
    west = F.floor(F.col("longitude") - side)
    columns = F.sequence(west, F.least(F.floor(F.col("longitude") + side), west + 359))
    cells = points.select("*", F.explode(rows).alias("_row"), columns.alias("_columns")).select(
        "*", F.explode("_columns").alias("_column"))
    placed = cells.select(
        "station_id", "latitude", "longitude", (F.col("_row") + 0.5).alias("lat"),
        (F.pmod(F.col("_column") + 180, F.lit(360)) - 179.5).alias("lon"))
    return placed.select("station_id", "lat", "lon", haversine_km(
        "latitude", "longitude", "lat", "lon").alias("distance_km")).where(
        F.col("distance_km") <= radius_km)


def monthly_temperature_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and cell, the stations' mean temperatures weighted by 1 / distance squared."""
    monthly = stats.monthly_stats(clean_readings(spark, base_dir, ["temperature"]), ["station_id"])
    located = table(spark, base_dir, "stations").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    near = monthly.select("station_id", "year", "month", "avg").join(
        cells_in_reach(located), "station_id")
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(NEAREST_KM)), F.lit(2.0))
    return near.groupBy("year", "month", "lat", "lon").agg(
        F.count(F.lit(1)).alias("stations"),
        (F.sum(weight * F.col("avg")) / F.sum(weight)).alias("temperature"))


# Reference SQL (DuckDB dialect): every station against every cell.
MONTHLY_TEMPERATURE_GRID_SQL = f"""WITH {ARCHIVE_CELLS_CTE},
monthly AS (
  SELECT station_id, year(ts_utc) AS year, month(ts_utc) AS month, avg(value) AS value
  FROM ({CLEAN_CELLS_SQL.format(cells='bound')}) WHERE measure = 'temperature' GROUP BY 1, 2, 3
),
grid AS (SELECT a.i + 0.5::DOUBLE AS lat, o.i + 0.5::DOUBLE AS lon
         FROM range(-90, 90) a(i), range(-180, 180) o(i)),
near AS (
  SELECT s.station_id, g.lat, g.lon,
         {haversine_sql('s.latitude', 's.longitude', 'g.lat', 'g.lon')} AS km
  FROM stations s, grid g WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
)
SELECT year, month, lat, lon, count(*) AS stations,
       sum(value / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temperature
FROM monthly JOIN near USING (station_id) WHERE km <= 300 GROUP BY 1, 2, 3, 4"""
