"""Laws the jobs must obey whatever the data: mergeable summaries, partitioning."""

import pytest
from pyspark.sql import functions as F

from oracle import diff
from stratus.functions import timefns
from stratus.operators import binding, stats
from stratus.plans import monthly
from stratus.plans.common import station_dim, table
from stratus.sources import archive


def test_daily_summaries_merge_into_monthly_statistics(spark, data_root):
    base = f"{data_root}/sf0.01"
    lines = table(spark, base, "wide_lines")
    stations = table(spark, base, "stations")
    dim = station_dim(spark, base, country=True).select("station_id", "country")
    cells = binding.bound_observations(lines, stations, ["temperature"], dim)
    daily = stats.daily_summary(cells, ["country", "station_id"])
    merged = stats.merge_summaries(
        daily.withColumn("year", F.year("day")).withColumn("month", F.month("day")),
        ["country", "year", "month"]).select("country", "year", "month", "min", "max", "avg", "std")
    direct = monthly.country_monthly_stats(spark, base)
    assert not diff([tuple(r) for r in merged.collect()], [tuple(r) for r in direct.collect()],
                    rel=1e-7)


def test_constant_readings_merge_without_deviation(spark):
    rows = [(key, 290.15, f"2016-01-{day:02d} {hour:02d}:00:00")
            for key in ("a", None) for day in range(1, 29) for hour in range(24 - day % 3)]
    rows += [("near", 290.15 + n % 2 * 1e-9, f"2016-01-{1 + n % 28:02d} 00:00:00") for n in range(56)]
    frame = spark.createDataFrame(rows, "key string, value double, ts_utc string").withColumn(
        "ts_utc", F.col("ts_utc").cast("timestamp_ntz"))
    merged = stats.merge_summaries(stats.daily_summary(frame, ["key"]), ["key"])
    got = {r.key: r for r in merged.collect()}
    assert {(got[key].avg, got[key].std) for key in ("a", None)} == {(290.15, 0.0)}
    assert abs(got["near"].std - 5.05e-10) < 1e-11


def test_hours_that_a_zone_skips_or_repeats_are_plain_hours(spark):
    times = ["2017-03-12 01:59:59.5", "2017-03-12 02:30:00", "2017-03-12 03:00:00", "2017-11-05 01:30:00", "1969-12-31 23:10:00"]
    frame = spark.createDataFrame([(t,) for t in times], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        start = F.lit("2017-03-12 01:00:00").cast("timestamp_ntz")
        got = frame.select(
            timefns.hour_start("t").cast("string"), timefns.seconds_between(start, "t"),
            timefns.from_utc_instant(timefns.as_utc_instant("t")) == F.col("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == [f"{t[:13]}:00:00" for t in times]
    assert [r[1] for r in got[:3]] == [3599.5, 5400.0, 7200.0] and all(r[2] for r in got)


def test_unpivot_ignores_input_partitioning(spark, data_root):
    base = f"{data_root}/odd"
    lines = table(spark, base, "wide_lines")
    one = archive.unpivot_archive(lines.coalesce(1))
    many = archive.unpivot_archive(lines.repartition(7, "line"))
    assert not diff([tuple(r) for r in one.collect()], [tuple(r) for r in many.collect()])
