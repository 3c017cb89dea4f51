"""Grouped statistics with fixed-size aggregation state.

Every statistic here is a built-in aggregate (partial aggregation before the
shuffle, state independent of group size), so a country holding a third of
all readings costs one partial row per task, not a list of its values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.operators.joins import join_dimension


def summary_aggs(value: str = "value", count_name: str = "n") -> list[Column]:
    """Count, min, max, mean and sample standard deviation (NULL for one value)."""
    v = F.col(value)
    return [
        F.count(v).alias(count_name),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("avg"),
        F.stddev_samp(v).alias("std"),
    ]


def with_year_month(df: DataFrame, ts: str = "ts_utc") -> DataFrame:
    return df.withColumn("year", F.year(ts).cast("int")).withColumn(
        "month", F.month(ts).cast("int"))


def monthly_stats(df: DataFrame, keys: list[str], ts: str = "ts_utc",
                  value: str = "value", with_count: bool = True) -> DataFrame:
    """Per keys and UTC year-month of ``ts``: n, min, max, avg, std of ``value``."""
    grouped = with_year_month(df, ts).groupBy(*keys, "year", "month").agg(
        *summary_aggs(value))
    cols = [*keys, "year", "month"] + (["n"] if with_count else []) + [
        "min", "max", "avg", "std"]
    return grouped.select(*cols)


def daily_summary(df: DataFrame, keys: list[str], ts: str = "ts_utc",
                  value: str = "value") -> DataFrame:
    """Per keys and UTC day: n, min, max, mean and m2 (sum of squared deviations).

    m2 = var_pop * n, so the rows merge exactly into coarser statistics.
    """
    v = F.col(value)
    return df.groupBy(*keys, F.to_date(ts).alias("day")).agg(
        F.count(v).alias("n"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("m2"))


def merge_summaries(df: DataFrame, keys: list[str]) -> DataFrame:
    """Merge (n, min, max, mean, m2) rows into n, min, max, avg, std per keys.

    Deviations are taken from a value that all of a group's rows share, its
    minimum, so readings far from zero lose no digits: constant readings give a
    deviation of exactly 0.
    """
    # A struct of keys equals another one where both hold nulls in the same places.
    rows = df.withColumn("_group", F.struct(*keys))
    least = rows.groupBy("_group").agg(F.min("min").alias("_base"))
    off = F.col("mean") - F.col("_base")
    agg = join_dimension(rows, least, "_group").groupBy(*keys).agg(
        F.sum("n").alias("n"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.min("_base").alias("_base"), F.sum(F.col("n") * off).alias("_s1"),
        F.sum(F.col("m2") + F.col("n") * off * off).alias("_s2"))
    constant = F.col("min") == F.col("max")
    mean = F.col("_s1") / F.col("n")
    m2 = F.greatest(F.col("_s2") - F.col("n") * mean * mean, F.lit(0.0))
    return agg.select(
        *keys, "n", "min", "max",
        F.when(constant, F.col("min")).otherwise(F.col("_base") + mean).alias("avg"),
        F.when(F.col("n") > 1, F.when(constant, 0.0).otherwise(
            F.sqrt(m2 / (F.col("n") - 1)))).alias("std"))


def to_decimal_stats(df: DataFrame, precision: int = 10, scale: int = 2) -> DataFrame:
    """Statistics rounded half away from zero to ``scale`` decimals, as decimals."""
    t = f"decimal({precision},{scale})"
    out = [c for c in df.columns if c not in ("min", "max", "avg", "std")]
    return df.select(
        *out,
        F.round("min", scale).try_cast(t).alias("my_min"),
        F.round("max", scale).try_cast(t).alias("my_max"),
        F.round("avg", scale).try_cast(t).alias("my_avg"),
        F.round("std", scale).try_cast(t).alias("my_std"))


def rollup_stats(df: DataFrame, key: str, ts: str = "ts_utc",
                 value: str = "value") -> DataFrame:
    """Statistics at month, year and all-time levels in one grouping-sets pass."""
    base = with_year_month(df, ts)
    grouped = base.rollup(key, "year", "month").agg(
        *summary_aggs(value), F.grouping_id().alias("_gid"))
    # rollup gives (key, year, month), (key, year), (key) and the grand total;
    # only the first three levels are wanted.
    level = (F.when(F.col("_gid") == 0, "month")
             .when(F.col("_gid") == 1, "year")
             .when(F.col("_gid") == 3, "all"))
    return grouped.where(F.col("_gid") <= 3).select(
        key, level.alias("level"), "year", "month", "n", "min", "max", "avg", "std").where(
        F.col("level").isNotNull())


def approx_quantiles(df: DataFrame, keys: list[str], value: str,
                     probs: dict[str, float], accuracy: int = 10000,
                     count_name: str = "n") -> DataFrame:
    """Approximate quantiles per group with rank error at most n / accuracy."""
    names = list(probs)
    q = F.percentile_approx(value, [probs[n] for n in names], accuracy).alias("_q")
    grouped = df.groupBy(*keys).agg(F.count(value).alias(count_name), q)
    return grouped.select(*keys, count_name,
                          *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
