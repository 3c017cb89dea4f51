"""Local-time jobs and the seasonal temperature-gap ranking.

For a city and year the summer mean covers local June to September and the
winter mean local January to April of the same year, both over local hours
12:00:00 to 15:59:59; the gap is their absolute difference. Cities are ranked
within their country by gap, largest first, ties broken by city name. The
previous-year rank counts every city with a gap that year; the current rank
counts only cities with a gap in both years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.text import shortest_float_text
from stratus.functions.timefns import offset_hours, utc_to_local
from stratus.operators.binding import enrich_stations, station_timezones
from stratus.plans.archive import ARCHIVE_CELLS_CTE, ws_chars_sql
from stratus.plans.common import bound_readings, plausible, table
from stratus.plans.geo import NEAREST_PLACE_CTE, ZONE_CTE
from stratus.session import materialise

# Season months and afternoon hours of the gap question (local time).
SUMMER_MONTHS = (6, 7, 8, 9)
WINTER_MONTHS = (1, 2, 3, 4)
AFTERNOON_HOURS = (12, 15)
DEFAULT_YEAR = 2017
DEFAULT_OFFSET_INSTANT = "2017-01-15 12:00:00"


def _local_temperatures(spark: SparkSession, base_dir: str, country: bool,
                        years: tuple[int, ...] | None = None,
                        clean: bool = False) -> DataFrame:
    # A coarse UTC range, padded by a day on each side, prunes lines in the scan;
    # the exact local filter follows.
    between = None if not years else (
        dt.datetime(min(years), 1, 1) - dt.timedelta(days=1),
        dt.datetime(max(years) + 1, 1, 1) + dt.timedelta(days=1))
    cells = bound_readings(spark, base_dir, ["temperature"], country=country, tz=True,
                           with_value=not clean, between=between)
    cells = (plausible(cells) if clean else cells).where(F.col("tz").isNotNull())
    if country:
        cells = cells.where(F.col("country").isNotNull())
    return cells.withColumn("ts_local", utc_to_local("ts_utc", "tz"))


def local_time_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bound temperature reading with its station's local wall-clock time."""
    cells = _local_temperatures(spark, base_dir, country=False)
    return cells.select("file_name", "line_no", "col_no", "station_id", "tz", "ts_utc",
                        "ts_local", "value")


def local_daily_extremes(spark: SparkSession, base_dir: str, clean: bool = False) -> DataFrame:
    """Per station and local date: readings, min, max and mean temperature.

    With ``clean`` lost decimal points are restored and implausible values left out.
    """
    cells = _local_temperatures(spark, base_dir, country=False, clean=clean)
    return cells.groupBy("station_id", F.to_date("ts_local").alias("local_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.avg("value").alias("mean"))


def diurnal_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean temperature by country, local month and local hour, pooled over readings."""
    cells = _local_temperatures(spark, base_dir, country=True)
    return cells.groupBy("country", F.month("ts_local").cast("int").alias("month"),
                         F.hour("ts_local").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean"))


def _season(ts_local) -> F.Column:
    m = F.month(ts_local)
    return (F.when(m.isin(*SUMMER_MONTHS), "summer")
            .when(m.isin(*WINTER_MONTHS), "winter"))


def seasonal_means_of(cells: DataFrame) -> DataFrame:
    lo, hi = AFTERNOON_HOURS
    afternoon = cells.where(F.hour("ts_local").between(lo, hi)).withColumn(
        "season", _season(F.col("ts_local"))).where(F.col("season").isNotNull())
    # The station's name depends on its id alone, so grouping by it costs
    # nothing and keeps the aggregation hash-based.
    return afternoon.groupBy("country", F.col("station_city").alias("city"), "station_id",
                             F.year("ts_local").cast("int").alias("year"), "season").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean")).select(
        "country", "city", "station_id", "year", "season", "readings", "mean")


def seasonal_gaps_of(means: DataFrame) -> DataFrame:
    """One row per station and year having both seasons: summer, winter and gap."""
    paired = means.groupBy("country", "city", "station_id", "year").agg(
        F.max(F.when(F.col("season") == "summer", F.col("mean"))).alias("summer"),
        F.max(F.when(F.col("season") == "winter", F.col("mean"))).alias("winter"))
    paired = paired.where(F.col("summer").isNotNull() & F.col("winter").isNotNull())
    return paired.withColumn("gap", F.abs(F.col("summer") - F.col("winter")))


def seasonal_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean local-afternoon temperature per station, local year and season."""
    return seasonal_means_of(_local_temperatures(spark, base_dir, country=True))


def seasonal_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and year, summer and winter afternoon means and their gap."""
    return seasonal_gaps_of(seasonal_means(spark, base_dir))


def _gap_rank(df: DataFrame, name: str = "rank") -> F.Column:
    order = Window.partitionBy("country").orderBy(F.desc("gap"), F.asc("city"))
    return F.row_number().over(order).cast("int").alias(name)


def ranking_of(gaps: DataFrame, year: int) -> DataFrame:
    """The ranking of ``year`` with previous-year positions, from seasonal gaps.

    Both years are ranked in one pass over the (small) gaps table: positions
    within each country and year, the previous-year position carried to the
    station's current row by a window, then the current rank among stations
    having both years.
    """
    both_years = gaps.where(F.col("year").isin(year - 1, year)).select(
        "country", "city", "station_id", "year", "gap")
    by_year = Window.partitionBy("country", "year").orderBy(F.desc("gap"), F.asc("city"))
    per_station = Window.partitionBy("country", "station_id")
    ranked = both_years.withColumn("_pos", F.row_number().over(by_year)).withColumn(
        "prev_rank", F.max(F.when(F.col("year") == year - 1, F.col("_pos"))).over(per_station)
        .cast("int"))
    cur = ranked.where((F.col("year") == year) & F.col("prev_rank").isNotNull())
    return cur.select("country", _gap_rank(cur), "city", "gap", "prev_rank")


def seasonal_gap_ranking(spark: SparkSession, base_dir: str,
                         year: int = DEFAULT_YEAR) -> DataFrame:
    """Per country, cities ranked by this year's seasonal gap, with last year's rank."""
    cells = _local_temperatures(spark, base_dir, country=True, years=(year - 1, year))
    gaps = seasonal_gaps_of(seasonal_means_of(cells))
    return ranking_of(gaps, year)


def seasonal_gap_top3(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR,
                      k: int = 3) -> DataFrame:
    """The ``k`` largest seasonal gaps per country with their previous-year rank."""
    return seasonal_gap_ranking(spark, base_dir, year).where(F.col("rank") <= k)


def country_gap_ranking(spark: SparkSession, base_dir: str, country: str | None = None,
                        year: int = DEFAULT_YEAR) -> DataFrame:
    """The full ranking of one country, selected by exact name.

    Without a country name the country with the most ranked cities is shown
    (ties by name), a useful default for a first look at the data.
    """
    ranking = seasonal_gap_ranking(spark, base_dir, year)
    if country is None:
        ranking = materialise(ranking)  # at most one row per station, read twice
        busiest = ranking.groupBy("country").count().orderBy(
            F.desc("count"), F.asc("country")).limit(1).collect()
        if not busiest:
            return ranking.limit(0)
        country = busiest[0]["country"]
    return ranking.where(F.col("country") == F.lit(country))


def gap_ranking_report(spark: SparkSession, base_dir: str,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    """The top three per country as printable lines: rank-city: gap, (year position: n)."""
    top = seasonal_gap_top3(spark, base_dir, year)
    line = F.concat(
        F.col("rank").cast("string"), F.lit("-"), F.col("city"), F.lit(": "),
        shortest_float_text("gap"), F.lit(f", ({year - 1} position: "),
        F.col("prev_rank").cast("string"), F.lit(")"))
    return top.select("country", "rank", line.alias("line"))


def gap_ranking_export(spark: SparkSession, base_dir: str,
                       year: int = DEFAULT_YEAR) -> DataFrame:
    """The saved ranking: 'country ; city' and a (gap, zero-based previous position) pair."""
    ranking = seasonal_gap_ranking(spark, base_dir, year)
    return ranking.select(
        "country",
        F.concat(F.col("country"), F.lit(" ; "), F.col("city")).alias("ID"),
        F.struct(F.col("gap").alias("_1"),
                 (F.col("prev_rank") - 1).cast("long").alias("_2")).alias("value"),
        "rank")


def gap_rank_movement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each city's gap rank in its country moved between consecutive years."""
    gaps = seasonal_gaps(spark, base_dir)
    order = Window.partitionBy("country", "year").orderBy(F.desc("gap"), F.asc("city"))
    ranked = gaps.select("country", "city", "station_id", "year",
                         F.row_number().over(order).cast("int").alias("rank"))
    history = Window.partitionBy("station_id").orderBy("year")
    ranked = ranked.withColumn("_prev_year", F.lag("year").over(history)).withColumn(
        "prev_rank", F.lag("rank").over(history))
    moved = ranked.where(F.col("_prev_year") == F.col("year") - 1)
    return moved.select("country", "city", "station_id", "year", "rank", "prev_rank",
                        (F.col("prev_rank") - F.col("rank")).cast("int").alias("moved"))


def station_utc_offsets(spark: SparkSession, base_dir: str,
                        instant: str = DEFAULT_OFFSET_INSTANT) -> DataFrame:
    """Each zoned station's wall-clock time at an instant and its whole-hour offset."""
    stations = table(spark, base_dir, "stations")
    zones = station_timezones(stations, table(spark, base_dir, "tz_zones")).where(
        F.col("tz").isNotNull())
    at = F.lit(instant).cast("timestamp_ntz")
    local = utc_to_local(at, "tz")
    return zones.select("station_id", "tz", local.alias("local_time"),
                        offset_hours(at, local).alias("offset_hours"))


def station_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations with trimmed name, coordinates, country, time zone and duplicate flag."""
    return enrich_stations(table(spark, base_dir, "stations"), table(spark, base_dir, "places"),
                           table(spark, base_dir, "tz_zones"))


# Reference SQL (DuckDB dialect) for the local-time and seasonal jobs.
_LOCAL_CTE = f"""{ARCHIVE_CELLS_CTE}, {NEAREST_PLACE_CTE}, {ZONE_CTE},
local AS (
  SELECT b.file_name, b.line_no, b.col_no, b.station_id, z.tz, b.ts_utc,
         CAST(timezone(z.tz, timezone('UTC', b.ts_utc)) AS TIMESTAMP) AS ts_local, b.value,
         co.country, trim(st.city, {ws_chars_sql()}) AS city
  FROM bound b JOIN zone_of z USING (station_id)
  LEFT JOIN country_of co USING (station_id)
  JOIN stations st USING (station_id)
  WHERE b.measure = 'temperature' AND b.value IS NOT NULL
),
means AS (
  SELECT country, city, station_id, year(ts_local) AS year,
         CASE WHEN month(ts_local) BETWEEN 6 AND 9 THEN 'summer' ELSE 'winter' END AS season,
         count(*) AS readings, avg(value) AS mean
  FROM local
  WHERE country IS NOT NULL AND hour(ts_local) BETWEEN 12 AND 15
    AND (month(ts_local) BETWEEN 6 AND 9 OR month(ts_local) BETWEEN 1 AND 4)
  GROUP BY ALL
),
gaps AS (
  SELECT country, city, station_id, year,
         max(mean) FILTER (WHERE season = 'summer') AS summer,
         max(mean) FILTER (WHERE season = 'winter') AS winter,
         abs(max(mean) FILTER (WHERE season = 'summer')
             - max(mean) FILTER (WHERE season = 'winter')) AS gap
  FROM means GROUP BY ALL
  HAVING count(*) FILTER (WHERE season = 'summer') > 0
     AND count(*) FILTER (WHERE season = 'winter') > 0
),
prev AS (
  SELECT country, station_id,
         row_number() OVER (PARTITION BY country ORDER BY gap DESC, city) AS prev_rank
  FROM gaps WHERE year = {DEFAULT_YEAR - 1}
),
ranking AS (
  SELECT g.country,
         CAST(row_number() OVER (PARTITION BY g.country ORDER BY g.gap DESC, g.city) AS INTEGER)
           AS rank,
         g.city, g.gap, CAST(p.prev_rank AS INTEGER) AS prev_rank
  FROM gaps g JOIN prev p USING (country, station_id) WHERE g.year = {DEFAULT_YEAR}
)"""

LOCAL_TIME_OBSERVATIONS_SQL = f"""WITH {_LOCAL_CTE}
SELECT file_name, line_no, col_no, station_id, tz, ts_utc, ts_local, value FROM local"""

LOCAL_DAILY_EXTREMES_SQL = f"""WITH {_LOCAL_CTE}
SELECT station_id, CAST(ts_local AS DATE) AS local_date, count(*) AS readings,
       min(value) AS min, max(value) AS max, avg(value) AS mean
FROM local GROUP BY 1, 2"""

DIURNAL_PROFILE_SQL = f"""WITH {_LOCAL_CTE}
SELECT country, month(ts_local) AS month, hour(ts_local) AS hour, count(*) AS readings,
       avg(value) AS mean
FROM local WHERE country IS NOT NULL GROUP BY 1, 2, 3"""

SEASONAL_MEANS_SQL = f"WITH {_LOCAL_CTE} SELECT * FROM means"

SEASONAL_GAPS_SQL = f"WITH {_LOCAL_CTE} SELECT * FROM gaps"

SEASONAL_GAP_RANKING_SQL = f"WITH {_LOCAL_CTE} SELECT * FROM ranking"

SEASONAL_GAP_TOP3_SQL = f"WITH {_LOCAL_CTE} SELECT * FROM ranking WHERE rank <= 3"

GAP_RANK_MOVEMENT_SQL = f"""WITH {_LOCAL_CTE},
ranked AS (
  SELECT country, city, station_id, year,
         row_number() OVER (PARTITION BY country, year ORDER BY gap DESC, city) AS rank
  FROM gaps
)
SELECT c.country, c.city, c.station_id, c.year, CAST(c.rank AS INTEGER) AS rank,
       CAST(p.rank AS INTEGER) AS prev_rank, CAST(p.rank - c.rank AS INTEGER) AS moved
FROM ranked c JOIN ranked p ON p.station_id = c.station_id AND p.year = c.year - 1"""

STATION_UTC_OFFSETS_SQL = f"""WITH {ZONE_CTE},
t AS (SELECT station_id, tz,
             CAST(timezone(tz, timezone('UTC', TIMESTAMP '{DEFAULT_OFFSET_INSTANT}')) AS TIMESTAMP)
               AS local_time
      FROM zone_of)
SELECT station_id, tz, local_time,
       CAST(trunc(date_diff('minute', TIMESTAMP '{DEFAULT_OFFSET_INSTANT}', local_time) / 60)
            AS INTEGER) AS offset_hours
FROM t"""
