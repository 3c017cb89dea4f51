"""Country- and station-level statistics of the numeric archive measures.

Statistics pool every hourly reading of a group (repeated lines included);
a country mean is never a mean of city means. A station's country is the
country of its nearest gazetteer place; stations without one form the NULL
country group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import NUMERIC_MEASURES, cleaned_value, within_limits
from stratus.operators import stats
from stratus.plans.archive import ARCHIVE_CELLS_CTE, CLEANED_VALUE_SQL, WITHIN_LIMITS_SQL
from stratus.plans.common import bound_readings, table
from stratus.plans.geo import NEAREST_PLACE_CTE
from stratus.session import run_folder
from stratus.sinks.writers import write_store
from stratus.sources import archive

# Quantiles of the dashboard view and the rank accuracy of their sketch.
DASHBOARD_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
QUANTILE_ACCURACY = 10000


def country_monthly_stats(spark: SparkSession, base_dir: str,
                          measure: str = "temperature") -> DataFrame:
    """Per country and UTC month: min, max, mean and sample std of one measure."""
    cells = bound_readings(spark, base_dir, [measure], country=True)
    return stats.monthly_stats(cells, ["country"], with_count=False)


def country_monthly_stats_decimal(spark: SparkSession, base_dir: str,
                                  measure: str = "temperature") -> DataFrame:
    """The country-month statistics rounded half away from zero to decimal(10,2)."""
    cells = bound_readings(spark, base_dir, [measure], country=True)
    cells = cells.withColumn("country", F.trim("country"))
    return stats.to_decimal_stats(stats.monthly_stats(cells, ["country"], with_count=False))


def country_monthly_stats_all_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country-month statistics of temperature, pressure and humidity in one pass."""
    cells = bound_readings(spark, base_dir, NUMERIC_MEASURES, country=True)
    return stats.monthly_stats(cells, ["measure", "country"], with_count=False)


def station_monthly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure, station and UTC month: n, min, max, mean and sample std."""
    cells = bound_readings(spark, base_dir, NUMERIC_MEASURES)
    return stats.monthly_stats(cells, ["measure", "station_id"])


def daily_station_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure, city and UTC day: n, min, max, mean and m2, mergeable upward."""
    cells = archive.numeric_cells(table(spark, base_dir, "wide_lines")).where(
        F.col("value").isNotNull())
    return stats.daily_summary(cells, ["measure", "city"])


def monthly_stats_from_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly statistics per measure and city, merged from stored daily summaries.

    The summaries are stored by measure and month, so a late day renews its own
    month without reading the archive again.
    """
    month = F.trunc("day", "month")
    store = run_folder(spark, "daily-summaries")
    write_store(daily_station_summary(spark, base_dir).withColumn("month_start", month), store,
                ["measure", "month_start"])
    return merge_stored_days(spark, store)


def merge_stored_days(spark: SparkSession, store: str) -> DataFrame:
    """Monthly statistics of the daily summaries in ``store``."""
    days = spark.read.parquet(store).withColumn("year", F.year("day")).withColumn("month", F.month("day"))
    return stats.merge_summaries(days, ["measure", "city", "year", "month"])


def daily_value_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each city-day's readings of a measure as one ascending list (repeats kept)."""
    cells = archive.numeric_cells(table(spark, base_dir, "wide_lines")).where(
        F.col("value").isNotNull())
    return cells.groupBy("measure", "city", F.to_date("ts_utc").alias("day")).agg(
        F.sort_array(F.collect_list("value")).alias("values"))


def country_stats_rollup(spark: SparkSession, base_dir: str,
                         measure: str = "temperature") -> DataFrame:
    """Statistics per country at month, year and all-time level in one result."""
    cells = bound_readings(spark, base_dir, [measure], country=True)
    return stats.rollup_stats(cells, "country")


def year_over_year_monthly_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country-month mean against the same month a year earlier, per measure."""
    monthly = country_monthly_stats_all_measures(spark, base_dir)
    # One pass: within each measure, country (NULL is a group of its own) and
    # calendar month, the previous row by year is the same month a year
    # earlier when its year is one less.
    history = Window.partitionBy("measure", "country", "month").orderBy("year")
    with_prev = monthly.withColumn("_prev_year", F.lag("year").over(history)).withColumn(
        "prev_avg", F.lag("avg").over(history))
    joined = with_prev.where(F.col("_prev_year") == F.col("year") - 1)
    return joined.select("measure", "country", "year", "month", "avg", "prev_avg",
                         (F.col("avg") - F.col("prev_avg")).alias("change"))


def approx_monthly_temperature_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per country and month."""
    cells = stats.with_year_month(
        bound_readings(spark, base_dir, ["temperature"], country=True))
    return stats.approx_quantiles(cells, ["country", "year", "month"], "value",
                                  DASHBOARD_QUANTILES, QUANTILE_ACCURACY)


def clean_country_monthly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-month statistics of repaired, plausible values of every numeric measure."""
    cells = bound_readings(spark, base_dir, NUMERIC_MEASURES, country=True,
                           with_value=False)
    cleaned = cells.withColumn("value", cleaned_value("cell", "measure"))
    cleaned = cleaned.where(within_limits("value", "measure"))
    return stats.monthly_stats(cleaned, ["measure", "country"])


# Reference SQL (DuckDB dialect) for the statistics jobs.
def _country_stats_sql(measures: str, with_measure: bool) -> str:
    m = "b.measure, " if with_measure else ""
    return f"""WITH {ARCHIVE_CELLS_CTE}, {NEAREST_PLACE_CTE}
SELECT {m}co.country, year(b.ts_utc) AS year, month(b.ts_utc) AS month,
       min(b.value) AS min, max(b.value) AS max, avg(b.value) AS avg,
       stddev_samp(b.value) AS std
FROM bound b LEFT JOIN country_of co USING (station_id)
WHERE b.measure IN ({measures}) AND b.value IS NOT NULL
GROUP BY ALL"""


COUNTRY_MONTHLY_STATS_SQL = _country_stats_sql("'temperature'", False)
COUNTRY_MONTHLY_STATS_ALL_MEASURES_SQL = _country_stats_sql(
    "'temperature', 'pressure', 'humidity'", True)
COUNTRY_MONTHLY_STATS_DECIMAL_SQL = f"""WITH s AS ({COUNTRY_MONTHLY_STATS_SQL})
SELECT trim(country) AS country, year, month,
       CAST(CAST(min AS VARCHAR) AS DECIMAL(10, 2)) AS my_min,
       CAST(CAST(max AS VARCHAR) AS DECIMAL(10, 2)) AS my_max,
       CAST(CAST(avg AS VARCHAR) AS DECIMAL(10, 2)) AS my_avg,
       CAST(CAST(std AS VARCHAR) AS DECIMAL(10, 2)) AS my_std
FROM s"""

STATION_MONTHLY_STATS_SQL = f"""WITH {ARCHIVE_CELLS_CTE}
SELECT measure, station_id, year(ts_utc) AS year, month(ts_utc) AS month, count(*) AS n,
       min(value) AS min, max(value) AS max, avg(value) AS avg, stddev_samp(value) AS std
FROM bound WHERE measure IN ('temperature', 'pressure', 'humidity') AND value IS NOT NULL
GROUP BY ALL"""

DAILY_STATION_SUMMARY_SQL = f"""WITH {ARCHIVE_CELLS_CTE}
SELECT measure, city, CAST(ts_utc AS DATE) AS day, count(*) AS n, min(value) AS min,
       max(value) AS max, avg(value) AS mean, var_pop(value) * count(*) AS m2
FROM cells WHERE measure IN ('temperature', 'pressure', 'humidity') AND value IS NOT NULL
GROUP BY ALL"""

MONTHLY_STATS_FROM_DAYS_SQL = f"""WITH {ARCHIVE_CELLS_CTE}
SELECT measure, city, year(ts_utc) AS year, month(ts_utc) AS month, count(*) AS n,
       min(value) AS min, max(value) AS max, avg(value) AS avg, stddev_samp(value) AS std
FROM cells WHERE measure IN ('temperature', 'pressure', 'humidity') AND value IS NOT NULL
GROUP BY ALL"""

DAILY_VALUE_LISTS_SQL = f"""WITH {ARCHIVE_CELLS_CTE}
SELECT measure, city, CAST(ts_utc AS DATE) AS day, list(value ORDER BY value) AS values
FROM cells WHERE measure IN ('temperature', 'pressure', 'humidity') AND value IS NOT NULL
GROUP BY ALL"""

COUNTRY_STATS_ROLLUP_SQL = f"""WITH {ARCHIVE_CELLS_CTE}, {NEAREST_PLACE_CTE},
v AS (
  SELECT co.country, year(b.ts_utc) AS year, month(b.ts_utc) AS month, b.value
  FROM bound b LEFT JOIN country_of co USING (station_id)
  WHERE b.measure = 'temperature' AND b.value IS NOT NULL
)
SELECT country,
       CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, month, count(*) AS n, min(value) AS min, max(value) AS max, avg(value) AS avg,
       stddev_samp(value) AS std
FROM v GROUP BY GROUPING SETS ((country, year, month), (country, year), (country))"""

YEAR_OVER_YEAR_MONTHLY_CHANGE_SQL = f"""WITH s AS ({COUNTRY_MONTHLY_STATS_ALL_MEASURES_SQL})
SELECT a.measure, a.country, a.year, a.month, a.avg, p.avg AS prev_avg, a.avg - p.avg AS change
FROM s a JOIN s p ON p.measure = a.measure AND p.country IS NOT DISTINCT FROM a.country
  AND p.year = a.year - 1 AND p.month = a.month"""

CLEAN_COUNTRY_MONTHLY_STATS_SQL = f"""WITH {ARCHIVE_CELLS_CTE}, {NEAREST_PLACE_CTE},
cleaned AS (
  SELECT b.*, {CLEANED_VALUE_SQL.format(cell='b.cell', measure='b.measure')} AS clean
  FROM bound b WHERE b.measure IN ('temperature', 'pressure', 'humidity')
)
SELECT c.measure, co.country, year(c.ts_utc) AS year, month(c.ts_utc) AS month, count(*) AS n,
       min(clean) AS min, max(clean) AS max, avg(clean) AS avg, stddev_samp(clean) AS std
FROM cleaned c LEFT JOIN country_of co USING (station_id)
WHERE {WITHIN_LIMITS_SQL.format(value='clean', measure='c.measure')}
GROUP BY ALL"""
