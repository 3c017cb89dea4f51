"""Jobs that publish results: files, per-key outputs and partitioned stores.

Each function computes a result with the matching job and writes it; it
returns what a caller needs to report (validation findings, counts).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.parsing import NUMERIC_MEASURES
from stratus.operators import feed as feed_ops
from stratus.plans import archive as archive_jobs
from stratus.plans.clear_sky import clear_cities_by_year
from stratus.plans.common import table
from stratus.plans.exports import export_documents, monthly_stats_export
from stratus.plans.feed import daily_extremes_of
from stratus.plans.monthly import country_monthly_stats_decimal
from stratus.plans.quality import clean_cells, dropped_line_counts, rejected_cells
from stratus.plans.seasonal import DEFAULT_YEAR, gap_ranking_export
from stratus.plans.unified import unified_hourly_observations
from stratus.session import materialise
from stratus.sinks import writers
from stratus.sources import archive


def publish_clear_cities(spark: SparkSession, base_dir: str, out: str) -> None:
    """The clear-spring cities per year as one JSON Lines file ordered by year."""
    writers.write_json_single(clear_cities_by_year(spark, base_dir), out, ["year"])


def publish_monthly_stats(spark: SparkSession, base_dir: str, out: str,
                          run_id: str) -> DataFrame:
    """Monthly statistics, one output per measure and run; returns missing stations.

    The validation report names every station without a column in a
    measure's files instead of stopping at the first.
    """
    missing = materialise(archive_jobs.missing_stations(spark, base_dir).where(
        F.col("measure").isin(*NUMERIC_MEASURES)))
    docs = monthly_stats_export(spark, base_dir)
    writers.write_json_per_run(docs, out, run_id, "measure", ["ID"])
    return missing


def publish_decimal_stats(spark: SparkSession, base_dir: str, out: str, run_id: str,
                          measures: Iterable[str] = NUMERIC_MEASURES) -> None:
    """Country-month statistics as decimals, one JSON Lines output per measure and run."""
    results = [country_monthly_stats_decimal(spark, base_dir, measure).withColumn(
        "measure", F.lit(measure)) for measure in measures]
    writers.write_json_per_run(reduce(DataFrame.unionByName, results), out, run_id, "measure",
                               ["country", "year", "month"])


def publish_gap_ranking(spark: SparkSession, base_dir: str, out: str,
                        year: int = DEFAULT_YEAR) -> None:
    """One ranking per country, rows ordered by rank: ID and (gap, previous position)."""
    ranking = gap_ranking_export(spark, base_dir, year)
    writers.write_json_by_key(ranking.select("country", "rank", "ID", "value"), out,
                              "country", ["rank"])


def publish_documents(spark: SparkSession, base_dir: str, out: str, fmt: str = "text") -> None:
    """The three questions' results as JSON documents grouped by collection."""
    writers.write_documents(export_documents(spark, base_dir), out, fmt)


def ingest_archive(spark: SparkSession, base_dir: str, out: str) -> dict[str, DataFrame]:
    """Write the cleaned store (by measure and year) and the quarantine of rejected cells.

    Returns small reports: dropped lines per file and header problems.
    """
    lines = table(spark, base_dir, "wide_lines")
    cells = materialise(archive.unpivot_archive(lines))
    kept = clean_cells(cells).withColumn("year", F.year("ts_utc"))
    writers.write_store(kept, f"{out}/store", ["measure", "year"])
    writers.write_store(rejected_cells(cells), f"{out}/quarantine", ["measure", "reason"])
    audit = archive_jobs.archive_header_audit(spark, base_dir)
    problems = audit.where((F.col("stations") != 1) | F.col("repeated")
                           | (F.col("extra_headers") > 0))
    return {"dropped_lines": dropped_line_counts(lines), "header_problems": problems}


def build_unified_store(spark: SparkSession, base_dir: str, out: str) -> None:
    """Write the unified hourly series partitioned by measure and month.

    Partitions are overwritten dynamically, so rerunning after later feed data
    replaces exactly the hours of the months it touches.
    """
    unified = unified_hourly_observations(spark, base_dir).withColumn(
        "month", F.substring(F.col("hour_start").cast("string"), 1, 7))
    writers.write_store(unified, out, ["measure", "month"])


def merge_latest_values(increment: DataFrame, store: str) -> None:
    """Upsert valid feed messages into the keyed store (partitioned by measure and day).

    Only partitions the increment touches are read, merged (latest arrival,
    then larger msg_id, wins) and rewritten; the merged rows are checkpointed
    first so the rewrite never reads the files it replaces.
    """
    spark = increment.sparkSession
    inc = increment.withColumn("day", F.to_date("observed_at"))
    merged = inc
    existing = writers.read_existing(spark, store)
    if existing is not None:
        touched = inc.select("measure", "day").distinct()
        old = existing.join(touched, ["measure", "day"], "left_semi")
        merged = old.unionByName(inc.select(*old.columns))
    latest = feed_ops.latest_values(merged.drop("day")).withColumn(
        "day", F.to_date("observed_at"))
    writers.write_store(materialise(latest), store, ["measure", "day"])


def update_daily_extremes(increment: DataFrame, latest_store: str, out: str) -> None:
    """Upsert valid feed messages and renew the daily extremes of the days they touch.

    A correction replaces its reading in ``latest_store`` first, so a day's row
    in ``out`` (partitioned by day) never keeps a value that was withdrawn.
    """
    merge_latest_values(increment, latest_store)
    touched = increment.where(F.col("measure") == "temperature").select(
        F.to_date("observed_at").alias("day")).distinct()
    latest = increment.sparkSession.read.parquet(latest_store).where(
        F.col("measure") == "temperature").join(touched, "day", "left_semi")
    writers.write_store(daily_extremes_of(latest.drop("day")), out, ["day"])
