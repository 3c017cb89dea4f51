"""Station geography jobs: country, time zone, neighbours and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.parsing import WHITESPACE
from stratus.operators import binding
from stratus.operators.graph import connected_components
from stratus.operators.spatial import links_within, nearest_neighbours
from stratus.plans.common import station_dim, table
from stratus.session import run_folder
from stratus.sinks.writers import write_store

# Neighbour count and network link distance (km).
NEIGHBOURS = 5
NETWORK_LINK_KM = 50.0


def _located(spark: SparkSession, base_dir: str) -> DataFrame:
    stations = table(spark, base_dir, "stations")
    return stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def nearest_place_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station with its nearest gazetteer place, that place's country and distance."""
    return binding.nearest_place_country(table(spark, base_dir, "stations"),
                                         table(spark, base_dir, "places"))


def station_timezones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station with the zone polygon containing it (smallest zone_id on overlap)."""
    return binding.station_timezones(table(spark, base_dir, "stations"),
                                     table(spark, base_dir, "tz_zones"))


def enrich_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station dimension with country, time zone and a duplicate-name flag."""
    return binding.enrich_stations(table(spark, base_dir, "stations"),
                                   table(spark, base_dir, "places"),
                                   table(spark, base_dir, "tz_zones"))


def store_station_dimension(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Write the station dimension to ``out``, in place of an earlier one, and read it back.

    Jobs join it once the session setting ``stratus.stationDimension`` names ``out``.
    """
    write_store(enrich_stations(spark, base_dir), out, [])
    return spark.read.parquet(out)


def station_dimension_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station dimension, stored in a new folder and read back."""
    return store_station_dimension(spark, base_dir, run_folder(spark, "station-dimension"))


def nearby_stations(spark: SparkSession, base_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """For every located station, its ``k`` nearest other stations."""
    pts = _located(spark, base_dir)
    cands = pts.select(F.col("station_id").alias("neighbour_id"), "lat", "lon")
    return nearest_neighbours(pts, cands, k, point_id="station_id", cand_id="neighbour_id",
                              exclude_self=True)


def station_network_components(spark: SparkSession, base_dir: str,
                               link_km: float = NETWORK_LINK_KM) -> DataFrame:
    """Connected groups of stations linked when at most ``link_km`` apart."""
    pts = _located(spark, base_dir)
    edges = links_within(pts, link_km, point_id="station_id")
    comps = connected_components(pts.select("station_id"), edges, node="station_id")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        "station_id", F.col("component").alias("component_id"), "size")


def station_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries having stations, with station rows and distinct trimmed city names."""
    named = station_dim(spark, base_dir, country=True)
    return named.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("stations"), F.countDistinct("station_city").alias("cities"))


def _ws_sql() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2}))"
            f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))")


# Reference SQL (DuckDB dialect): brute-force nearest place per station, as
# CTEs ``nearest`` (every station row) and ``country_of``.
NEAREST_PLACE_CTE = f"""
nn AS (
  SELECT s.station_id, p.place_id, p.country,
         {haversine_sql('s.latitude', 's.longitude', 'p.latitude', 'p.longitude')} AS distance_km
  FROM stations s, places p
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
),
nn_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, place_id) AS rn
  FROM nn
),
nearest AS (
  SELECT s.station_id, r.place_id, r.country, r.distance_km
  FROM stations s LEFT JOIN nn_ranked r ON r.station_id = s.station_id AND r.rn = 1
),
country_of AS (SELECT station_id, country FROM nearest)
"""

NEAREST_PLACE_COUNTRY_SQL = f"WITH {NEAREST_PLACE_CTE} SELECT * FROM nearest"

STATION_COUNTRIES_SQL = f"""WITH {NEAREST_PLACE_CTE}
SELECT n.country, count(*) AS stations,
       count(DISTINCT trim(s.city, {_ws_sql()})) AS cities
FROM stations s JOIN nearest n USING (station_id)
WHERE n.country IS NOT NULL GROUP BY n.country"""

NEARBY_STATIONS_SQL = f"""
WITH located AS (SELECT * FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.station_id, b.station_id AS neighbour_id,
         {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_km
  FROM located a, located b WHERE a.station_id <> b.station_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY distance_km, neighbour_id) AS rank
  FROM pairs
)
SELECT station_id, rank, neighbour_id, distance_km FROM ranked WHERE rank <= 5"""

# Reference SQL (DuckDB dialect): brute-force even-odd test of every station
# against every zone edge, as the CTE ``zone_of`` (located stations in a zone).
ZONE_CTE = """
zone_rings AS (
  SELECT zone_id, tz, rings[r] AS ring
  FROM (SELECT *, generate_subscripts(rings, 1) AS r FROM tz_zones)
),
zone_edges AS (
  SELECT zone_id, tz, ring[i] AS a,
         ring[CASE WHEN i = len(ring) THEN 1 ELSE i + 1 END] AS b
  FROM (SELECT *, generate_subscripts(ring, 1) AS i FROM zone_rings)
),
crossings AS (
  SELECT s.station_id, e.zone_id, e.tz,
         count(*) FILTER (WHERE CASE WHEN (e.a.lat > s.latitude) <> (e.b.lat > s.latitude)
           THEN s.longitude < (e.b.lon - e.a.lon) * (s.latitude - e.a.lat)
                              / (e.b.lat - e.a.lat) + e.a.lon
           ELSE false END) AS n
  FROM stations s, zone_edges e
  WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
  GROUP BY ALL
),
zone_of AS (
  SELECT station_id, min(zone_id) AS zone_id, arg_min(tz, zone_id) AS tz
  FROM crossings WHERE n % 2 = 1 GROUP BY station_id
)
"""

STATION_TIMEZONES_SQL = f"""WITH {ZONE_CTE}
SELECT s.station_id, z.zone_id, z.tz FROM stations s LEFT JOIN zone_of z USING (station_id)"""

ENRICH_STATIONS_SQL = f"""WITH {NEAREST_PLACE_CTE}, {ZONE_CTE}
SELECT s.station_id, trim(s.city, {_ws_sql()}) AS city, s.latitude, s.longitude, n.country, z.tz,
       count(*) OVER (PARTITION BY trim(s.city, {_ws_sql()})) > 1 AS dup_name
FROM stations s LEFT JOIN nearest n USING (station_id) LEFT JOIN zone_of z USING (station_id)"""
