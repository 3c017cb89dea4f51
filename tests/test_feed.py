"""Feed validation, upserts and the streaming jobs, including restarts.

Messages built here are made up for the tests.
"""

import datetime as dt
import os
import random
import re

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import diff
from stratus.operators import feed
from stratus.plans import feed as feed_jobs
from stratus.sources.tables import SCHEMAS

T0 = dt.datetime(2017, 11, 1, 12, 0, 0)


def msg(i, station, measure, obs, rec, text):
    return (i, station, measure, obs, rec, text)


def test_validation_reasons_in_order(spark):
    later = T0 + dt.timedelta(minutes=5)
    rows = [
        msg(1, None, "temperature", T0, later, "280"),
        msg(2, 99, "temperature", T0, later, "280"),
        msg(3, 1, "wind", T0, later, "3"),
        msg(4, 1, "temperature", None, later, "280"),
        msg(5, 1, "temperature", dt.datetime(1970, 1, 2), later, "280"),
        msg(6, 1, "temperature", later, T0, "280"),
        msg(7, 1, "humidity", T0, later, "  "),
        msg(8, 1, "pressure", T0, later, "1e3"),
        msg(9, 1, "temperature", T0, later, "-9999"),
        msg(10, 1, " Temperature", T0, later, " 281.5 "),
        msg(11, 1, "WEATHER_DESCRIPTION", T0, later, "sky is clear"),
        msg(11, 1, "WEATHER_DESCRIPTION", T0, later, "sky is clear"),
    ]
    readings = spark.createDataFrame(rows, SCHEMAS["readings"])
    stations = spark.createDataFrame([(1, "A", 0.0, 0.0)], SCHEMAS["stations"])
    checked = feed.validate(readings.dropDuplicates(["msg_id"]), stations)
    reasons = {r.msg_id: r.reason for r in checked.collect()}
    assert reasons == {1: "no_station", 2: "unknown_station", 3: "bad_measure", 4: "bad_time",
                       5: "bad_time", 6: "bad_time", 7: "no_value", 8: "bad_value",
                       9: "out_of_range", 10: None, 11: None}
    valid = {r.msg_id: (r.measure, r.value, r.description)
             for r in feed.valid_messages(readings, stations).collect()}
    assert valid == {10: ("temperature", 281.5, None),
                     11: ("weather_description", None, "sky is clear")}


def test_latest_values_ignore_arrival_order(spark):
    rows = [msg(i, 1, "temperature", T0, T0 + dt.timedelta(minutes=m), str(v))
            for i, m, v in [(1, 1, 280.0), (2, 90, 281.0), (3, 90, 282.0), (4, 30, 283.0)]]
    valid = spark.createDataFrame(rows, SCHEMAS["readings"]).withColumn(
        "value", F.col("value_text").cast("double")).withColumn(
        "description", F.lit(None).cast("string"))
    rng = random.Random(3)
    for _ in range(3):
        shuffled = valid.orderBy(F.rand(rng.randint(0, 999))).repartition(3)
        row = feed.latest_values(shuffled).first()
        assert (row.msg_id, row.value) == (3, 282.0)


def test_previous_row_crosses_day_buckets(spark):
    times = [T0, T0 + dt.timedelta(hours=11, minutes=59), T0 + dt.timedelta(hours=13),
             T0 + dt.timedelta(days=2)]
    df = spark.createDataFrame([(1, t, float(i)) for i, t in enumerate(times)],
                               "station_id long, observed_at timestamp_ntz, value double")
    got = sorted((r.observed_at, r.prev_observed_at, r.prev_value)
                 for r in feed.with_previous(df, "station_id", "observed_at", ["value"]).collect())
    assert got == [(times[0], None, None), (times[1], times[0], 0.0),
                   (times[2], times[1], 1.0), (times[3], times[2], 2.0)]


def _split_readings(data_root, folder, parts):
    """Write the sf0.01 feed as ``parts`` files, in arrival order, under ``folder``."""
    table = pq.read_table(f"{data_root}/sf0.01/readings.parquet").sort_by("msg_id")
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_silences_lie_between_the_ends_of_spans(spark):
    at = [T0 + dt.timedelta(minutes=m) for m in (0, 0, 170, 181, 361, 541, 722, 5000)]
    times = spark.createDataFrame(
        [(1, t) for t in at] + [(2, at[0]), (2, at[-1]), (3, at[0])],
        "station_id long, observed_at timestamp_ntz")
    found = feed_jobs.silences(times)
    assert sorted((r.station_id, r.silent_from, r.silent_to, round(r.hours * 60)) for r in found.collect()) == [
        (1, at[5], at[6], 181), (1, at[6], at[7], 4278), (2, at[0], at[-1], 5000)]
    short = feed_jobs.silences(times.where("station_id = 1"), hours=0.5)
    assert [round(r.hours * 60) for r in short.orderBy("silent_from").collect()] == [170, 180, 180, 181, 4278]
    # Messages are reduced to spans before any are moved or put in order.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"(hashpartitioning\(|Sort \[)[^\n]*observed_at", plan)
