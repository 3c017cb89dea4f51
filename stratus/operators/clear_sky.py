"""Clear-sky days, months and springs from hourly weather descriptions.

Two day rules exist side by side: a day is clear by *ratio* when at least
75% of its rows say the sky is clear (null and blank cells count as rows),
and clear by *hours* when at least 14 of its rows do. A month passes with
15 or more clear days, and a city-year qualifies when March, April and May
all pass. Days and months are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import CLEAR_LABEL

# Day and month rules of the clear-sky question.
CLEAR_RATIO = 0.75
CLEAR_MIN_HOURS = 14
CLEAR_MIN_DAYS = 15
SPRING_MONTHS = (3, 4, 5)


def clear_flag(cell: str = "cell", label: str = CLEAR_LABEL):
    """1 when the description equals the label exactly, otherwise 0 (NULL too)."""
    return F.when(F.col(cell) == label, 1).otherwise(0)


def daily_clear_flags(cells: DataFrame, key: str = "city", ts: str = "ts_utc",
                      ratio: float = CLEAR_RATIO, min_hours: int = CLEAR_MIN_HOURS,
                      label: str = CLEAR_LABEL) -> DataFrame:
    """Per key and UTC day: rows, clear_rows and both day rules."""
    daily = cells.groupBy(key, F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(clear_flag("cell", label)).cast("long").alias("clear_rows"))
    return daily.select(
        key, "day", "rows", "clear_rows",
        (F.col("clear_rows") >= F.col("rows") * F.lit(ratio)).alias("by_ratio"),
        (F.col("clear_rows") >= min_hours).alias("by_hours"))


def monthly_clear_days(daily: DataFrame, key: str = "city",
                       min_days: int = CLEAR_MIN_DAYS) -> DataFrame:
    """Per key and UTC month: days, clear days under each rule, and passes."""
    monthly = daily.groupBy(key, F.year("day").cast("int").alias("year"),
                            F.month("day").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("by_ratio").alias("clear_by_ratio"),
        F.count_if("by_hours").alias("clear_by_hours"))
    return monthly.select(
        key, "year", "month", "days", "clear_by_ratio", "clear_by_hours",
        (F.col("clear_by_ratio") >= min_days).alias("passes_ratio"),
        (F.col("clear_by_hours") >= min_days).alias("passes_hours"))


def qualifying_years(daily: DataFrame, rule: str, key: str = "city",
                     months=SPRING_MONTHS, min_days: int = CLEAR_MIN_DAYS) -> DataFrame:
    """(key, year) whose given months all have at least ``min_days`` clear days.

    ``rule`` is ``by_ratio`` or ``by_hours``. Only the chosen months are read,
    and the division (all months pass) is a count of passing months.
    """
    months = list(months)
    clear = daily.where(F.col(rule) & F.month("day").isin(*months))
    per_month = clear.groupBy(key, F.year("day").cast("int").alias("year"),
                              F.month("day").alias("month")).count()
    passing = per_month.where(F.col("count") >= min_days)
    return passing.groupBy(key, "year").agg(F.count(F.lit(1)).alias("_months")).where(
        F.col("_months") == len(months)).select(key, "year")


def cities_per_year(city_years: DataFrame) -> DataFrame:
    """One row per year: the distinct cities, sorted by code point."""
    return city_years.groupBy("year").agg(
        F.sort_array(F.collect_set("city")).alias("cities"))


def clear_streaks(daily: DataFrame, key: str = "city", rule: str = "by_ratio") -> DataFrame:
    """Per key and year, the longest run of consecutive clear days and its start.

    Runs are found with the gaps-and-islands pattern: for clear days in date
    order, ``day - row_number`` is constant along a run. Runs belong to the
    year of their first day. A later year that such a run reaches, and in which
    no run begins, has a longest run of 0 days and no start.
    """
    clear = daily.where(F.col(rule)).select(key, "day")
    order = Window.partitionBy(key).orderBy("day")
    islands = clear.withColumn(
        "_grp", F.date_sub(F.col("day"), F.row_number().over(order).cast("int")))
    runs = islands.groupBy(key, "_grp").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"),
        F.count(F.lit(1)).cast("int").alias("length"))
    reached = runs.select(key, "start_day", "length", F.explode(
        F.sequence(F.year("start_day"), F.year("end_day"))).alias("year"))
    begun = F.year("start_day") == F.col("year")
    per_year = reached.select(
        key, F.col("year").cast("int").alias("year"),
        F.when(begun, F.col("length")).otherwise(0).alias("length"),
        F.when(begun, F.col("start_day")).alias("start_day"))
    best = per_year.groupBy(key, "year").agg(F.max_by(
        F.struct("length", "start_day"),
        F.struct("length", -F.unix_date("start_day"))).alias("_b"))
    return best.select(key, "year", F.col("_b.length").alias("longest"),
                       F.col("_b.start_day").alias("start_day"))
