"""Archive files read from storage, SQL views, and exported keys read back."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import diff
from stratus.functions.keys import split_monthly_key, split_ranking_key
from stratus.operators.joins import BROADCAST_MAX_BYTES
from stratus.plans import exports, monthly, seasonal
from stratus.sources.files import read_archive_files
from stratus.plans.views import register_views


@pytest.mark.parametrize("offset_bytes", [BROADCAST_MAX_BYTES, 0])
def test_archive_files_round_trip_with_line_numbers(spark, data_root, scratch, offset_bytes):
    table = pq.read_table(f"{data_root}/odd/wide_lines.parquet").to_pandas()
    folder = f"{scratch}/archive"
    os.makedirs(folder)
    for name, rows in table.groupby("file_name"):
        rows = rows.sort_values("line_no")
        assert list(rows["line_no"]) == list(range(1, len(rows) + 1))
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="\n") as f:
            f.write("\n".join(rows["line"]) + "\n")
    # Small splits force every file to be read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        got = read_archive_files(spark, folder, offset_bytes=offset_bytes)
        rows = [tuple(r) for r in got.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    want = [tuple(r) for r in table[["file_name", "line_no", "line"]].itertuples(index=False)]
    assert not diff(rows, want)


def test_views_answer_sql(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert register_views(spark, base) == ["descriptions", "observations", "station_dimension"]
    by_sql = spark.sql("""
        SELECT country, year(ts_utc) AS year, month(ts_utc) AS month, min(value) AS min,
               max(value) AS max, avg(value) AS avg, stddev_samp(value) AS std
        FROM observations WHERE measure = 'temperature' GROUP BY 1, 2, 3""")
    by_job = monthly.country_monthly_stats(spark, base)
    assert not diff([tuple(r) for r in by_sql.collect()], [tuple(r) for r in by_job.collect()])


def test_exported_keys_read_back(spark, data_root):
    base = f"{data_root}/sf0.1"
    saved = exports.monthly_stats_export(spark, base).select("measure", *split_monthly_key("ID"))
    direct = monthly.country_monthly_stats_all_measures(spark, base).select(
        "measure", "country", "year", "month")
    assert not diff([tuple(r) for r in saved.collect()], [tuple(r) for r in direct.collect()])
    ranking = seasonal.gap_ranking_export(spark, base).select(*split_ranking_key("ID"))
    plain = seasonal.seasonal_gap_ranking(spark, base).select("country", "city")
    assert not diff([tuple(r) for r in ranking.collect()], [tuple(r) for r in plain.collect()])
    assert ranking.where(F.col("city") == "").count() == 0
