"""Series jobs against brute-force versions, and held-out quality of the models."""

import datetime as dt
import math
import random

import numpy as np
import pytest

from stratus.operators.kmeans import kmeans_fixed_start
from stratus.plans import learning, unified


@pytest.fixture(scope="module")
def base(data_root):
    return f"{data_root}/sf0.01"


def lloyd(points: dict[int, list[float]], k: int, rounds: int):
    ids = sorted(points)
    x = np.array([points[i] for i in ids])
    centres = x[:k].copy()
    prev = None
    for _ in range(rounds):
        d = np.sqrt(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
        assign = d.argmin(axis=1)
        if prev is not None and (assign == prev).all():
            break
        for c in range(len(centres)):
            if (assign == c).any():
                centres[c] = x[assign == c].mean(axis=0)
        prev = assign
    dist = np.sqrt(((x - centres[assign]) ** 2).sum(axis=1))
    return {i: (int(a), float(dd)) for i, a, dd in zip(ids, assign, dist)}


def test_kmeans_matches_plain_lloyd(spark):
    rng = random.Random(11)
    pts = {i: [rng.gauss(c * 3, 1.0) for _ in range(12)]
           for i in range(1, 61) for c in [i % 4]}
    df = spark.createDataFrame([(i, v) for i, v in pts.items()], "id long, f array<double>")
    got = {r.id: (r.cluster, r.distance) for r in kmeans_fixed_start(df, "id", "f", 6, 50).collect()}
    want = lloyd(pts, 6, 50)
    assert {i: c for i, (c, _) in got.items()} == {i: c for i, (c, _) in want.items()}
    for i in pts:
        assert got[i][1] == pytest.approx(want[i][1], rel=1e-9, abs=1e-9)


def test_classifier_beats_majority_on_held_out_hours(spark, base):
    scored = learning.clear_sky_classifier(spark, base).toPandas()
    assert len(scored) > 100
    accuracy = (scored["prediction"] == scored["label"]).mean()
    majority = max(scored["label"].mean(), 1 - scored["label"].mean())
    assert accuracy >= majority


def test_forecast_is_no_worse_than_persistence(spark, base):
    scored = learning.next_hour_temperature_forecast(spark, base).toPandas()
    feats = learning.forecast_features(spark, base).toPandas()
    assert len(scored) > 100
    cut = scored["hour_start"].min()
    assert feats["target_hour"].min() < cut
    test = feats[feats["target_hour"] >= cut]
    persistence = (test["now"] - test["label"]).abs().mean()
    assert scored["error"].abs().mean() <= persistence * 1.05


def test_feed_messages_join_the_hourly_series_without_being_sorted(spark, base):
    plan = unified.unified_hourly_observations(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
