"""Hand-made archive files covering the parsing, binding and clear-sky rules.

All station names, files and readings here are made up for the tests.
"""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from stratus.functions import parsing
from stratus.operators import binding, clear_sky, stats
from stratus.sources import archive
from stratus.sources.tables import SCHEMAS


def lines_df(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMAS["wide_lines"])


def stations_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["stations"])


def test_csv_fields_handle_quotes_short_and_empty_fields(spark):
    df = spark.createDataFrame(
        [("a,,b",), (',"x, y",z',), (",a",), ("a,",), ('"q""r",s',), ("",)], "line string")
    got = [r[0] for r in df.select(archive.csv_fields(F.col("line"))).collect()]
    assert got == [["a", "", "b"], ["", "x, y", "z"], ["", "a"], ["a", ""], ['q"r', "s"], [""]]


@pytest.mark.parametrize("text,expected", [
    ("285.5", 285.5), (" 12.5 ", 12.5), ("\t-3", -3.0), (".5", 0.5), ("7.", 7.0),
    ("nan", None), ("inf", None), ("1e5", None), ("1_0", None), ("1.5d", None),
    ("abc", None), ("--", None), ("N/A", None), ("#VALUE!", None), ("", None), (None, None),
])
def test_plain_decimal(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parsing.plain_decimal("t")).first()[0] == expected


@pytest.mark.parametrize("measure,raw,value,accepted", [
    ("temperature", "285123", 285.123, True),
    ("temperature", "220", 220.0, True),
    ("temperature", "330", 330.0, True),
    ("temperature", "219.9", 219.9, False),
    ("pressure", "10132", 1013.2, True),
    ("humidity", "655", 655.0, False),
    ("humidity", "45", 45.0, True),
])
def test_decimal_point_repair_and_limits(spark, measure, raw, value, accepted):
    df = spark.createDataFrame([(raw, measure)], "cell string, measure string")
    v = parsing.cleaned_value("cell", "measure")
    row = df.select(v.alias("v"), parsing.within_limits(v, "measure").alias("ok")).first()
    assert row.v == pytest.approx(value)
    assert row.ok is accepted


def test_unpivot_dirty_file(spark):
    files = {
        "temperature_000001.csv": [
            "datetime,Alpha,Beta_Bay ,St. Gamma,Nowhere",
            "2017-03-01 00:00:00,280.5,,291.25,1",
            "2017-03-01 01:00:00,abc,279.0,nan,2",
            "2017-03-01 01:00:00,abc,279.0,nan,2",
            "datetime,Alpha,Beta_Bay,St. Gamma,Nowhere",
            "2017-03-01 02:00:00,281",
            "2017-13-01 03:00:00,1,2,3,4",
        ],
    }
    cells = archive.unpivot_archive(lines_df(spark, files))
    rows = sorted(tuple(r) for r in cells.select(
        "line_no", "col_no", "city", "cell", "value").collect())
    assert rows == [
        (2, 2, "Alpha", "280.5", 280.5), (2, 3, "Beta Bay", "", None),
        (2, 4, "St. Gamma", "291.25", 291.25), (2, 5, "Nowhere", "1", 1.0),
        (3, 2, "Alpha", "abc", None), (3, 3, "Beta Bay", "279.0", 279.0),
        (3, 4, "St. Gamma", "nan", None), (3, 5, "Nowhere", "2", 2.0),
        (4, 2, "Alpha", "abc", None), (4, 3, "Beta Bay", "279.0", 279.0),
        (4, 4, "St. Gamma", "nan", None), (4, 5, "Nowhere", "2", 2.0),
        (6, 2, "Alpha", "281", 281.0), (6, 3, "Beta Bay", None, None),
        (6, 4, "St. Gamma", None, None), (6, 5, "Nowhere", None, None),
    ]
    audit = archive.header_columns(lines_df(spark, files)).select("extra_headers").first()[0]
    assert audit == 1


def test_binding_uses_trimmed_unique_names(spark):
    files = {"pressure_000001.csv": ["datetime,Alpha,Twin,Loner",
                                     "2017-03-01 00:00:00,1000,1001,1002"]}
    stations = stations_df(spark, [(1, " Alpha\t", 1.0, 1.0), (2, "Twin", 2.0, 2.0),
                                   (3, "Twin ", 3.0, 3.0), (4, "Missing", 4.0, 4.0)])
    bound = binding.bound_observations(lines_df(spark, files), stations, ["pressure"])
    assert [(r.station_id, r.value) for r in bound.collect()] == [(1, 1000.0)]


def test_monthly_stats_pool_values_not_city_means(spark):
    # City A has 280, 282, 284, a blank and junk; city B has 290.
    files = {"temperature_000001.csv": [
        "datetime,A,B",
        "2017-03-01 00:00:00,280,290",
        "2017-03-01 01:00:00,282,",
        "2017-03-01 02:00:00,284,",
        "2017-03-01 03:00:00,,",
        "2017-03-01 04:00:00,abc,",
    ]}
    stations = stations_df(spark, [(1, "A", 1.0, 1.0), (2, "B", 2.0, 2.0)])
    attrs = spark.createDataFrame([(1, "X"), (2, "X")], "station_id long, country string")
    cells = binding.bound_observations(lines_df(spark, files), stations, ["temperature"], attrs)
    row = stats.monthly_stats(cells, ["country"]).first()
    assert (row.n, row.min, row.max, row.avg) == (4, 280.0, 290.0, 284.0)
    assert row.std == pytest.approx(4.3204938, abs=1e-7)
    single = stats.monthly_stats(cells.where(F.col("station_id") == 2), ["country"]).first()
    assert single.std is None
    dec = stats.to_decimal_stats(stats.monthly_stats(cells, ["country"], with_count=False)).first()
    assert str(dec.my_std) == "4.32"


def _day_cells(spark, clear: int, other: int, blank: int):
    start = dt.datetime(2017, 3, 1)
    texts = ["sky is clear"] * clear + ["light rain"] * other + [None] * blank
    rows = [("A", start + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "city string, ts_utc timestamp_ntz, cell string")


@pytest.mark.parametrize("clear,other,blank,by_ratio,by_hours", [
    (18, 6, 0, True, True), (17, 7, 0, False, True), (14, 10, 0, False, True),
    (13, 11, 0, False, False), (17, 0, 7, False, True), (3, 1, 0, True, False),
])
def test_clear_day_rules(spark, clear, other, blank, by_ratio, by_hours):
    row = clear_sky.daily_clear_flags(_day_cells(spark, clear, other, blank)).first()
    assert (row.by_ratio, row.by_hours) == (by_ratio, by_hours)


def test_clear_label_is_exact(spark):
    rows = [("A", dt.datetime(2017, 3, 1, h), t) for h, t in
            enumerate(["Sky is Clear", "sky is clear ", "sky is clear", "sky is clear"])]
    df = spark.createDataFrame(rows, "city string, ts_utc timestamp_ntz, cell string")
    assert clear_sky.daily_clear_flags(df).first().clear_rows == 2


def _daily(spark, counts: dict[int, int], year: int = 2017):
    rows = []
    for month, n in counts.items():
        for d in range(1, 32):
            try:
                day = dt.date(year, month, d)
            except ValueError:
                continue
            rows.append(("A", day, d <= n, d <= n))
    return spark.createDataFrame(rows, "city string, day date, by_ratio boolean, by_hours boolean")


@pytest.mark.parametrize("counts,qualifies", [
    ({3: 15, 4: 15, 5: 15}, True), ({3: 15, 4: 14, 5: 31}, False), ({3: 31, 4: 30}, False),
])
def test_spring_needs_all_three_months(spark, counts, qualifies):
    years = clear_sky.qualifying_years(_daily(spark, counts), "by_ratio").collect()
    assert (len(years) == 1) is qualifies


def test_streaks_take_longest_then_earliest(spark):
    days = [dt.date(2017, 1, d) for d in (1, 2, 3, 5, 6, 7, 10)]
    rows = [("A", d, True, True) for d in days]
    df = spark.createDataFrame(rows, "city string, day date, by_ratio boolean, by_hours boolean")
    row = clear_sky.clear_streaks(df).first()
    assert (row.longest, row.start_day) == (3, dt.date(2017, 1, 1))


def test_a_year_reached_only_by_an_earlier_run_has_no_streak_of_its_own(spark):
    days = [dt.date(2016, 12, 30) + dt.timedelta(days=i) for i in range(5)]
    rows = [("A", d, True, True) for d in days]
    df = spark.createDataFrame(rows, "city string, day date, by_ratio boolean, by_hours boolean")
    got = {r.year: (r.longest, r.start_day) for r in clear_sky.clear_streaks(df).collect()}
    assert got == {2016: (5, days[0]), 2017: (0, None)}


def test_code_for_cleaning_a_cell_is_small_enough_to_compile(spark, capsys):
    # The JVM only interprets methods of more than 8000 bytes.
    cells = spark.range(3).selectExpr("CAST(id AS STRING) AS cell", "'humidity' AS measure")
    value = parsing.cleaned_value("cell", "measure")
    cells.select("cell", value.alias("value")).where(
        parsing.within_limits("value", "measure")).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) < 8000
