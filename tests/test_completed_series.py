"""Gapless series, analogue days and mirrored archive columns, on rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from stratus.plans.analogues import analogues_of, complete_days
from stratus.plans.completion import without_gaps
from stratus.plans.mirrors import _likely_pairs, mirrored_in
from stratus.sources.tables import SCHEMAS

START = dt.datetime(2017, 3, 11)
KNOWN = "station_id long, hour_start timestamp_ntz, value double, source string"


def _at(hours):
    return START + dt.timedelta(hours=hours)


def _filled(spark, known):
    rows = spark.createDataFrame([(1, _at(h), v, "archive") for h, v in known.items()], KNOWN)
    got = without_gaps(rows).orderBy("hour_start").collect()
    assert [r.hour_start for r in got] == [_at(h) for h in range(min(known), max(known) + 1)]
    return {(r.hour_start - START) // dt.timedelta(hours=1): (r.value, r.source) for r in got}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_six_missing_hours_are_interpolated_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _filled(spark, {24: 280.0, 31: 287.0})
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {h: v for h, (v, source) in got.items() if source == "interpolated"} == pytest.approx(
        {h: 256.0 + h for h in range(25, 31)})


def test_longer_gaps_take_known_values_of_the_same_hour(spark):
    # Hour 34 is missing between 30 and 38. Hour 10 is a day before it; 394 is 15 days after
    # and 418 is 16 days after. Hour 11 is interpolated and must not count for hour 35.
    got = _filled(spark, {10: 270.0, 12: 290.0, 30: 280.0, 38: 281.0, 394: 274.0, 418: 999.0})
    assert got[11] == (280.0, "interpolated")
    assert got[34] == (272.0, "typical")
    assert got[35] == (None, None)
    assert got[36] == (290.0, "typical")


def test_a_single_known_hour_stays_alone(spark):
    assert _filled(spark, {5: 280.0}) == {5: (280.0, "archive")}
    assert without_gaps(spark.createDataFrame([], KNOWN)).count() == 0


def _hourly(spark, days):
    rows = [(1, measure, dt.datetime(2017, 1, 1) + dt.timedelta(days=int(day), hours=hour), float(value))
            for day, values in days.items()
            for measure, value in zip(("temperature", "pressure", "humidity"), values)
            for hour in range(24)]
    return spark.createDataFrame(
        rows, "station_id long, measure string, hour_start timestamp_ntz, value double")


def test_analogues_are_those_of_a_search_over_all_days(spark):
    rng = np.random.default_rng(5)
    # Few distinct values, so that many days are equally near; pressure never changes.
    days = {day: (280 + rng.integers(0, 4), 1000, 50 + rng.integers(0, 3)) for day in range(60) if day % 11}
    complete = complete_days(_hourly(spark, days)).cache()
    got = {r.day: r for r in analogues_of(complete, k=3, block_days=7).collect()}

    by_day = {r.day: r for r in complete.collect()}
    one = dt.timedelta(days=1)
    expected = {}
    for day, row in by_day.items():
        earlier = sorted(
            (float(np.square(np.subtract(row.weather, other.weather)).sum()), past)
            for past, other in by_day.items() if past < day and past + one in by_day)[:3]
        if len(earlier) == 3:
            expected[day] = [past for _, past in earlier]
    assert {day: r.analogues for day, r in got.items()} == expected
    for day, r in got.items():
        change = np.mean([by_day[past + one].mean - by_day[past].mean for past in r.analogues])
        assert r.forecast == pytest.approx(by_day[day].mean + change)
        assert r.observed == (by_day[day + one].mean if day + one in by_day else None)


def test_a_day_that_lacks_an_hour_is_not_complete(spark):
    hourly = _hourly(spark, {0: (280, 1000, 50), 1: (281, 1001, 51)})
    lacking = hourly.where("not (measure = 'humidity' and hour_start = timestamp_ntz'2017-01-02 05:00:00')")
    assert [r.day for r in complete_days(lacking).collect()] == [dt.date(2017, 1, 1)]
    assert analogues_of(complete_days(lacking)).count() == 0


def test_mirrored_columns_are_found_under_other_names_and_in_other_files(spark):
    rng = np.random.default_rng(3)
    hours = 800
    base, other = rng.integers(270, 300, (2, hours))
    at_limit, below = base.copy(), base.copy()
    at_limit[:80] += 100  # 720 of 800 hours are equal: exactly 90%
    below[:81] += 100

    def lines(name, header, columns, count=hours):
        return [(name, 1, "datetime," + ",".join(header))] + [
            (name, hour + 2, ",".join([str(_at(hour)), *(str(c[hour]) for c in columns)]))
            for hour in range(count)]

    rows = [
        *lines("temperature_a.csv", ["Alba", "Alba", "Brix"], [base, other, below]),
        *lines("temperature_b.csv", ["Cove"], [at_limit]),
        *lines("temperature_c.csv", ["Short"], [other], count=719),
        *lines("pressure_a.csv", ["Alba"], [base]),
        # A later line for a time that the column already has does not count.
        ("temperature_b.csv", 5000, f"{_at(100)},1"),
    ]
    got = mirrored_in(spark.createDataFrame(rows, SCHEMAS["wide_lines"])).collect()
    # Brix and Cove differ from Alba in the first hours by the same amount, so they mirror each other.
    assert sorted((r.file_name, r.col_no, r.city, r.other_file, r.other_col, r.other_city, r.hours, r.equal_hours)
                  for r in got) == [
        ("temperature_a.csv", 2, "Alba", "temperature_b.csv", 2, "Cove", 800, 720),
        ("temperature_a.csv", 4, "Brix", "temperature_b.csv", 2, "Cove", 800, 799)]


def test_columns_that_agree_by_chance_are_not_compared_in_full(spark):
    # Made-up readings of four different values: any two columns agree at a quarter of the times.
    values = spark.sql("""
        SELECT 'humidity' AS measure, struct(concat('humidity_', c.id % 2, '.csv') AS file_name,
                                             CAST(c.id AS INT) AS col_no) AS column,
               timestamp_ntz'2016-01-01 00:00:00' + make_dt_interval(0, CAST(t.id AS INT)) AS ts_utc,
               CAST(pmod(xxhash64(least(c.id, 6), t.id), 4) AS DOUBLE) AS value
        FROM range(8) c CROSS JOIN range(600) t""")
    for block_columns in (100, 3):
        pairs = _likely_pairs(values, block_columns).collect()
        assert [(p.first.col_no, p.second.col_no) for p in pairs] == [(6, 7)]
