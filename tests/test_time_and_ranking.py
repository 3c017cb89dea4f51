"""Local time conversion and the seasonal-gap ranking rules on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.functions.timefns import offset_hours, utc_to_local
from stratus.plans import seasonal


@pytest.mark.parametrize("utc,zone,local,offset", [
    ("2017-03-12 09:00:00", "America/Los_Angeles", "2017-03-12 01:00:00", -8),
    ("2017-03-12 10:00:00", "America/Los_Angeles", "2017-03-12 03:00:00", -7),
    ("2017-11-05 08:00:00", "America/Los_Angeles", "2017-11-05 01:00:00", -7),
    ("2017-11-05 09:00:00", "America/Los_Angeles", "2017-11-05 01:00:00", -8),
    ("2017-07-01 19:00:00", "America/Phoenix", "2017-07-01 12:00:00", -7),
    ("2017-06-30 22:00:00", "Asia/Jerusalem", "2017-07-01 01:00:00", 3),
    ("2017-07-01 06:30:00", "Asia/Kolkata", "2017-07-01 12:00:00", 5),
    ("2017-01-15 12:00:00", "America/St_Johns", "2017-01-15 08:30:00", -3),
    ("2017-10-01 01:00:00", "Pacific/Honolulu", "2017-09-30 15:00:00", -10),
])
def test_utc_to_local_and_offset(spark, utc, zone, local, offset):
    df = spark.createDataFrame([(utc, zone)], "u string, tz string").select(
        F.col("u").cast("timestamp_ntz").alias("u"), "tz")
    loc = utc_to_local("u", "tz")
    row = df.select(loc.alias("l"), offset_hours("u", loc).alias("o")).first()
    assert row.l == dt.datetime.fromisoformat(local)
    assert row.o == offset


def test_honolulu_last_summer_afternoon_counts(spark):
    rows = [("C", "Honolulu", 1, "Pacific/Honolulu", dt.datetime(2017, 10, 1, 1), 300.0),
            ("C", "Honolulu", 1, "Pacific/Honolulu", dt.datetime(2017, 1, 10, 23), 290.0)]
    df = spark.createDataFrame(
        rows, "country string, station_city string, station_id long, tz string, "
              "ts_utc timestamp_ntz, value double").withColumn(
        "ts_local", utc_to_local("ts_utc", "tz"))
    means = {r.season: r.mean for r in seasonal.seasonal_means_of(df).collect()}
    assert means == {"summer": 300.0, "winter": 290.0}


def _gaps(spark, rows):
    return spark.createDataFrame(
        rows, "country string, city string, station_id long, year int, gap double")


def test_previous_rank_counts_all_cities_current_rank_only_both_years(spark):
    rows = [("N", "A", 1, 2016, 10.0), ("N", "A", 1, 2017, 25.0),
            ("N", "B", 2, 2016, 20.0), ("N", "B", 2, 2017, 15.0),
            ("N", "C", 3, 2016, 30.0), ("N", "C", 3, 2017, 5.0),
            ("N", "D", 4, 2016, 40.0),
            ("N", "E", 5, 2017, 50.0)]
    got = sorted((r.city, r.rank, r.prev_rank)
                 for r in seasonal.ranking_of(_gaps(spark, rows), 2017).collect())
    assert got == [("A", 1, 4), ("B", 2, 3), ("C", 3, 2)]


def test_ties_broken_by_city_and_countries_compared_exactly(spark):
    rows = [("Niger", "Zed", 1, 2016, 5.0), ("Niger", "Zed", 1, 2017, 7.0),
            ("Niger", "Abe", 2, 2016, 5.0), ("Niger", "Abe", 2, 2017, 7.0),
            ("Nigeria", "Kay", 3, 2016, 1.0), ("Nigeria", "Kay", 3, 2017, 9.0)]
    ranking = seasonal.ranking_of(_gaps(spark, rows), 2017)
    niger = sorted((r.rank, r.city, r.prev_rank)
                   for r in ranking.where(F.col("country") == "Niger").collect())
    assert niger == [(1, "Abe", 1), (2, "Zed", 2)]


def test_warmer_winter_still_positive_gap(spark):
    means = spark.createDataFrame(
        [("C", "Austral", 1, 2017, "summer", 10, 280.0),
         ("C", "Austral", 1, 2017, "winter", 10, 295.0)],
        "country string, city string, station_id long, year int, season string, "
        "readings long, mean double")
    assert seasonal.seasonal_gaps_of(means).first().gap == 15.0


@pytest.mark.parametrize("value", [12.5, 0.1 + 0.2, 1e-05, 0.0005, 123456789.123, 15.0, 1e16,
                                   -0.00012, 1.5e16, 1e7, 0.0])
def test_report_numbers_read_back_exactly(spark, value):
    from stratus.functions.text import shortest_float_text

    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(shortest_float_text("v")).first()[0] == repr(value)
