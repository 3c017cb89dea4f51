"""Clear-sky jobs: which cities have clear springs, and related day counts.

Cities are the normalised column names of the description files; the same
name pools across files. Days and months are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import trim_ws
from stratus.operators import clear_sky
from stratus.plans.archive import ARCHIVE_CELLS_CTE, ws_chars_sql
from stratus.plans.common import bound_readings, table
from stratus.plans.geo import NEAREST_PLACE_CTE
from stratus.sources import archive


def _descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive.description_cells(table(spark, base_dir, "wide_lines"))


def daily_clear_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city-day with its row counts and both clear-day rules."""
    return clear_sky.daily_clear_flags(_descriptions(spark, base_dir))


def monthly_clear_day_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clear days per city and month under both rules, and whether the month passes."""
    return clear_sky.monthly_clear_days(daily_clear_flags(spark, base_dir))


def clear_cities_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, the cities with 15+ ratio-rule clear days in each of March, April, May."""
    daily = clear_sky.daily_clear_flags(_descriptions(spark, base_dir))
    years = clear_sky.qualifying_years(daily, "by_ratio")
    return clear_sky.cities_per_year(years)


def clear_city_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """(city, year) with 15+ hour-rule clear days in each of March, April and May."""
    daily = clear_sky.daily_clear_flags(_descriptions(spark, base_dir))
    return clear_sky.qualifying_years(daily, "by_hours")


def clear_day_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and year, the longest run of ratio-rule clear days and its first day."""
    return clear_sky.clear_streaks(daily_clear_flags(spark, base_dir))


def country_clear_hour_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of clear hourly reports per country and UTC month."""
    cells = bound_readings(spark, base_dir, ["weather_description"], country=True,
                           with_value=False)
    grouped = cells.groupBy("country", F.year("ts_utc").cast("int").alias("year"),
                            F.month("ts_utc").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(clear_sky.clear_flag("cell")).cast("long").alias("clear_rows"))
    return grouped.withColumn("share", F.col("clear_rows") / F.col("rows"))


def top_descriptions_per_country(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent description texts per country, as written."""
    cells = bound_readings(spark, base_dir, ["weather_description"], country=True,
                           with_value=False)
    texts = cells.where(F.col("cell").isNotNull() & (trim_ws("cell") != ""))
    counted = texts.groupBy("country", F.col("cell").alias("description")).agg(
        F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("country").orderBy(F.desc("rows"), F.asc("description"))
    ranked = counted.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("country", "rank", "description", "rows")


# Reference SQL (DuckDB dialect) for the clear-sky jobs.
_DAILY_CTE = f"""{ARCHIVE_CELLS_CTE},
daily AS (
  SELECT city, CAST(ts_utc AS DATE) AS day, count(*) AS rows,
         sum(CASE WHEN cell = 'sky is clear' THEN 1 ELSE 0 END) AS clear_rows
  FROM cells WHERE measure = 'weather_description' GROUP BY 1, 2
),
flags AS (
  SELECT *, clear_rows >= rows * 0.75 AS by_ratio, clear_rows >= 14 AS by_hours FROM daily
)"""

DAILY_CLEAR_FLAGS_SQL = f"WITH {_DAILY_CTE} SELECT * FROM flags"

MONTHLY_CLEAR_DAY_COUNTS_SQL = f"""WITH {_DAILY_CTE}
SELECT city, year(day) AS year, month(day) AS month, count(*) AS days,
       count(*) FILTER (WHERE by_ratio) AS clear_by_ratio,
       count(*) FILTER (WHERE by_hours) AS clear_by_hours,
       count(*) FILTER (WHERE by_ratio) >= 15 AS passes_ratio,
       count(*) FILTER (WHERE by_hours) >= 15 AS passes_hours
FROM flags GROUP BY 1, 2, 3"""

CLEAR_DAY_STREAKS_SQL = f"""WITH {_DAILY_CTE},
clear AS (
  SELECT city, day,
         day - CAST(row_number() OVER (PARTITION BY city ORDER BY day) AS INTEGER) AS grp
  FROM flags WHERE by_ratio
),
runs AS (
  SELECT city, min(day) AS start_day, CAST(count(*) AS INTEGER) AS length
  FROM clear GROUP BY city, grp
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, year(start_day)
                               ORDER BY length DESC, start_day) AS rn
  FROM runs
)
SELECT y.city, y.year, coalesce(r.length, 0) AS longest, r.start_day
FROM (SELECT DISTINCT city, year(day) AS year FROM clear) y
LEFT JOIN ranked r ON r.city = y.city AND year(r.start_day) = y.year AND r.rn = 1"""


def _qualifying_sql(rule: str) -> str:
    return f"""{_DAILY_CTE},
months AS (
  SELECT city, year(day) AS year, month(day) AS month FROM flags
  WHERE {rule} AND month(day) IN (3, 4, 5)
  GROUP BY 1, 2, 3 HAVING count(*) >= 15
),
qualifying AS (SELECT city, year FROM months GROUP BY 1, 2 HAVING count(*) = 3)"""


CLEAR_CITIES_BY_YEAR_SQL = f"""WITH {_qualifying_sql('by_ratio')}
SELECT year, list_sort(list(DISTINCT city)) AS cities FROM qualifying GROUP BY year"""

CLEAR_CITY_YEARS_SQL = f"WITH {_qualifying_sql('by_hours')} SELECT city, year FROM qualifying"

COUNTRY_CLEAR_HOUR_SHARE_SQL = f"""WITH {ARCHIVE_CELLS_CTE}, {NEAREST_PLACE_CTE}
SELECT co.country, year(b.ts_utc) AS year, month(b.ts_utc) AS month, count(*) AS rows,
       sum(CASE WHEN b.cell = 'sky is clear' THEN 1 ELSE 0 END) AS clear_rows,
       sum(CASE WHEN b.cell = 'sky is clear' THEN 1 ELSE 0 END) / count(*) AS share
FROM bound b LEFT JOIN country_of co USING (station_id)
WHERE b.measure = 'weather_description' GROUP BY 1, 2, 3"""

TOP_DESCRIPTIONS_PER_COUNTRY_SQL = f"""WITH {ARCHIVE_CELLS_CTE}, {NEAREST_PLACE_CTE},
c AS (
  SELECT co.country, b.cell AS description, count(*) AS rows
  FROM bound b LEFT JOIN country_of co USING (station_id)
  WHERE b.measure = 'weather_description' AND b.cell IS NOT NULL
    AND trim(b.cell, {ws_chars_sql()}) <> ''
  GROUP BY 1, 2
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY rows DESC, description)
                     AS INTEGER) AS rank FROM c)
SELECT country, rank, description, rows FROM r WHERE rank <= 5"""
