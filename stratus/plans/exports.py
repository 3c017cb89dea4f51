"""Saved forms of the three questions' results, as a document store receives them.

Documents are JSON text built by ``to_json`` on the executors; null
statistics are kept as JSON null so every document has the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.plans.clear_sky import clear_cities_by_year
from stratus.plans.monthly import (
    COUNTRY_MONTHLY_STATS_ALL_MEASURES_SQL,
    country_monthly_stats_all_measures,
)
from stratus.plans.seasonal import DEFAULT_YEAR, SEASONAL_GAP_RANKING_SQL, seasonal_gap_ranking

_KEEP_NULLS = {"ignoreNullFields": "false"}


def monthly_stats_key(country: str = "country") -> F.Column:
    """'country yyyy-mm' with the text 'null' for a missing country."""
    return F.concat(F.coalesce(F.col(country), F.lit("null")), F.lit(" "),
                    F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.col("month").cast("string"), 2, "0"))


def stats_map() -> F.Column:
    return F.create_map(F.lit("avg"), F.col("avg"), F.lit("max"), F.col("max"),
                        F.lit("min"), F.col("min"), F.lit("std"), F.col("std"))


def monthly_stats_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure: ID 'country yyyy-mm' and a map of avg, max, min and std."""
    monthly = country_monthly_stats_all_measures(spark, base_dir)
    return monthly.select("measure", monthly_stats_key().alias("ID"), stats_map().alias("value"))


def export_documents(spark: SparkSession, base_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """All three results as JSON documents tagged with their collection."""
    q1 = clear_cities_by_year(spark, base_dir).select(
        F.lit("query1").alias("collection"),
        F.to_json(F.struct("year", "cities"), _KEEP_NULLS).alias("document"))
    monthly = country_monthly_stats_all_measures(spark, base_dir)
    value = F.struct("avg", "max", "min", "std")
    q2 = monthly.select(
        F.lit("query2").alias("collection"),
        F.to_json(F.struct("measure", monthly_stats_key().alias("ID"), value.alias("value")),
                  _KEEP_NULLS).alias("document"))
    ranking = seasonal_gap_ranking(spark, base_dir, year)
    pair = F.struct(F.col("gap").alias("_1"), (F.col("prev_rank") - 1).cast("long").alias("_2"))
    q3 = ranking.select(
        F.lit("query3").alias("collection"),
        F.to_json(F.struct(F.concat(F.col("country"), F.lit(" ; "), F.col("city")).alias("ID"),
                           pair.alias("value")), _KEEP_NULLS).alias("document"))
    return q1.unionByName(q2).unionByName(q3)


# Reference SQL (DuckDB dialect) for the saved forms.
MONTHLY_STATS_EXPORT_SQL = f"""WITH s AS ({COUNTRY_MONTHLY_STATS_ALL_MEASURES_SQL})
SELECT measure,
       coalesce(country, 'null') || ' ' || lpad(CAST(year AS VARCHAR), 4, '0') || '-'
         || lpad(CAST(month AS VARCHAR), 2, '0') AS ID,
       MAP {{'avg': avg, 'max': max, 'min': min, 'std': std}} AS value
FROM s"""

GAP_RANKING_EXPORT_SQL = f"""WITH r AS ({SEASONAL_GAP_RANKING_SQL})
SELECT country, country || ' ; ' || city AS ID,
       {{'_1': gap, '_2': CAST(prev_rank - 1 AS BIGINT)}} AS value, rank
FROM r"""
