"""Station lists and histories on made-up files, stations, places and zones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stratus.plans import history, publish
from stratus.plans.archive import missing_stations
from stratus.sources import station_lists
from stratus.sources.tables import SCHEMAS


def write(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def listed(day, *lines, region="a"):
    return [(f"stations_{region}_{day}.csv", n + 1, line)
            for n, line in enumerate(("City,Latitude,Longitude", *lines))]


def test_station_file_loads_with_trimmed_names(spark, scratch):
    os.makedirs(f"{scratch}/lists")
    with open(f"{scratch}/lists/city_list.csv", "w", encoding="utf-8") as file:
        file.write('City,Latitude,Longitude\nSan Marlo,34.05,-118.24\n\tNew Aston ,40.7,-74.0\n'
                   '"Bay, East",31.2,34.8\nBay,x,1\n,1,1\nTwin,1,1\nTwin,2,2\nNew Aston,40.7,-74.0\nFar,95,1\n')
    loaded = station_lists.read_station_file(spark, f"{scratch}/lists")
    assert loaded.columns == SCHEMAS["stations"].names
    got = sorted(tuple(r)[1:] for r in loaded.collect())
    assert got == [("Bay, East", 31.2, 34.8), ("New Aston", 40.7, -74.0), ("San Marlo", 34.05, -118.24),
                   ("Twin", 1.0, 1.0), ("Twin", 2.0, 2.0)]
    assert loaded.select("station_id").distinct().count() == len(got)


def test_unusable_station_lines_are_kept_with_a_reason(spark):
    lines = spark.createDataFrame(
        listed("2016-01-01", "A,1,2", "A,1.0,2", "B,,2", "C,99,2", " ,1,2", "D,1,2", "D,2,2", "E,1", "")
        + listed("2016-02-01", "D,1,2,more") + [("stations.csv", 1, "City,"), ("stations.csv", 2, "Z,1,1")],
        SCHEMAS["station_lists"])
    aside = {(r.line_no, r.reason) for r in station_lists.quarantined_station_lines(lines).collect()}
    assert aside == {(4, "bad_coordinate"), (5, "out_of_range"), (6, "no_city"), (7, "ambiguous"),
                     (8, "ambiguous"), (9, "bad_coordinate"), (10, "no_city")}
    kept = {(str(r.edition), r.city) for r in station_lists.station_editions(lines).collect()}
    assert kept == {("2016-01-01", "A"), ("2016-02-01", "D")}


@pytest.fixture(scope="module")
def moving(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("moving"))
    zone = [[{"lon": x, "lat": y} for x, y in ((-5.0, -5.0), (5.0, -5.0), (5.0, 5.0), (-5.0, 5.0))]]
    write(
        spark, folder,
        station_lists=listed("2016-01-01", "A,1,1", "B,20,20") + listed("2016-03-01", "A,1,1")
        + listed("2016-05-01", "A,9,9", "B,20,20"),
        places=[(1, "p", "Varn", 0.0, 0.0), (2, "q", "Brin", 10.0, 10.0)],
        place_changes=[(1, 1, dt.datetime(2016, 2, 1), "Brin"), (2, 1, dt.datetime(2016, 2, 1), "Orl"),
                       (3, 1, dt.datetime(2016, 4, 1), "Orl"), (4, 7, dt.datetime(2016, 2, 1), "Orl")],
        tz_zones=[(1, "Etc/One", zone)],
        zone_changes=[(1, 1, dt.datetime(2015, 6, 1), "Etc/Two")],
        wide_lines=[("temperature_0.csv", 1, "datetime,A,B"), *(
            ("temperature_0.csv", month + 1, f"2016-0{month}-02 00:00:00,{280 + month},290") for month in range(1, 7))])
    return folder


def test_history_follows_moves_borders_and_zones(spark, moving):
    def day(month):
        return dt.datetime(2016, month, 1)

    got = sorted((tuple(r) for r in history.station_history(spark, moving).collect()), key=str)
    assert got == sorted([
        ("A", day(1), day(2), 1.0, 1.0, "Varn", "Etc/Two"), ("A", day(2), day(5), 1.0, 1.0, "Orl", "Etc/Two"),
        ("A", day(5), None, 9.0, 9.0, "Brin", None), ("B", day(1), day(3), 20.0, 20.0, "Brin", None),
        ("B", day(5), None, 20.0, 20.0, "Brin", None)], key=str)


def test_readings_count_for_the_country_of_their_time(spark, moving):
    found = {(r.country, r.month): (r.then_n, r.then_avg, r.now_n)
             for r in history.country_stats_by_borders(spark, moving).collect()}
    assert found[("Varn", 1)] == (1, 281.0, 0) and found[("Orl", 4)] == (1, 284.0, 0)
    assert found[("Brin", 1)] == (1, 290.0, 2) and found[("Brin", 3)] == (0, None, 1)
    assert found[("Brin", 6)] == (2, 288.0, 2)
    totals = history.country_stats_by_borders(spark, moving).groupBy("month").agg(
        F.sum("then_n").alias("then"), F.sum("now_n").alias("now")).collect()
    assert all(r.then == r.now for r in totals)


def test_stations_missing_from_files_without_a_usable_header(spark, scratch):
    write(spark, scratch, stations=[(1, " A\t", 1.0, 1.0), (2, "B", 1.0, 1.0)], wide_lines=[
        ("temperature_0.csv", 1, "datetime,A"), ("pressure_0.csv", 1, "datetime"),
        ("humidity_0.csv", 1, "2016-01-01 00:00:00,50")])
    got = sorted(tuple(r) for r in missing_stations(spark, scratch).collect())
    assert got == [("humidity", 1, "A"), ("humidity", 2, "B"), ("pressure", 1, "A"), ("pressure", 2, "B"),
                   ("temperature", 2, "B")]


def test_archive_store_quarantine_and_reports(spark, scratch):
    lines = ["datetime,A,Nowhere", "2016-01-01 00:00:00,285123,999", "datetime,A,Nowhere", "bad,1,2",
             "2017-01-01 00:00:00,x,", "2017-01-01 01:00:00,281"]
    write(spark, scratch, stations=[(1, "A", 1.0, 1.0)],
          wide_lines=[("temperature_0.csv", n + 1, line) for n, line in enumerate(lines)])
    reports = publish.ingest_archive(spark, scratch, f"{scratch}/out")
    stored = spark.read.parquet(f"{scratch}/out/store")
    assert sorted((r.measure, r.year, r.city, r.value) for r in stored.collect()) == [
        ("temperature", 2016, "A", 285.123), ("temperature", 2017, "A", 281.0)]
    aside = spark.read.parquet(f"{scratch}/out/quarantine").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in aside} == {"out_of_range": 1, "unparseable": 1, "blank": 2}
    assert [r.city for r in reports["header_problems"].collect() if r.stations == 0] == ["Nowhere"]
    dropped = reports["dropped_lines"].first().asDict()
    assert sorted(value for value in dropped.values() if isinstance(value, int)) == [1, 1]
