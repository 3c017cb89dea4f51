"""Approximate answers stay within their stated error against exact values."""

import math

import pytest
from pyspark.sql import functions as F

from stratus.operators import feed as feed_ops
from stratus.plans import feed, monthly
from stratus.plans.common import bound_readings


def within_rank(values, answer, q):
    """True when ``answer`` is a value whose 1-based rank is within 0.01 n of ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n - 1e-9)
    lo, hi = max(1, math.ceil(target - 0.01 * n)), min(n, math.floor(target + 0.01 * n))
    return answer in values[lo - 1:hi]


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.1"


def test_monthly_temperature_quantiles(spark, base):
    got = {(r.country, r.year, r.month): r for r in
           monthly.approx_monthly_temperature_quantiles(spark, base).collect()}
    cells = bound_readings(spark, base, ["temperature"], country=True).select(
        "country", F.year("ts_utc").alias("y"), F.month("ts_utc").alias("m"), "value").toPandas()
    groups = cells.groupby(["country", "y", "m"], dropna=False)["value"]
    assert len(got) == groups.ngroups
    for (country, y, m), vals in groups:
        key = (None if isinstance(country, float) else country, y, m)
        row = got[key]
        assert row.n == len(vals)
        assert row.p10 <= row.p50 <= row.p90
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert within_rank(list(vals), getattr(row, name), q)


def test_delay_quantiles(spark, base):
    got = {r.day: r for r in feed.feed_delay_quantiles(spark, base).collect()}
    delays = feed.feed_ingest(spark, base).select(
        F.to_date("received_at").alias("day"), feed_ops.delay_seconds().alias("d")).toPandas()
    for day, vals in delays.groupby("day")["d"]:
        row = got[day]
        assert row.messages == len(vals)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert within_rank(list(vals), getattr(row, name), q)


def test_active_stations_estimate(spark, base):
    est = feed.approx_active_stations_per_hour(spark, base)
    exact = feed.feed_ingest(spark, base).groupBy(
        F.date_trunc("hour", "observed_at").cast("timestamp_ntz").alias("hour_start")).agg(
        F.countDistinct("station_id").alias("exact"))
    rows = est.join(exact, "hour_start", "full").collect()
    assert rows
    for r in rows:
        assert r.exact is not None and r.stations_est is not None
        assert abs(r.stations_est - r.exact) <= 0.05 * r.exact
