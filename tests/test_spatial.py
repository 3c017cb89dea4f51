"""Spatial joins against brute force on made-up points, zones and gazetteers."""

import math
import random

import pytest
from plain_geometry import haversine, plain_components

from stratus.functions.geo import EARTH_RADIUS_KM
from stratus.operators.graph import connected_components
from stratus.operators.spatial import containing_polygon, links_within, nearest_neighbours


def random_points(n, seed):
    rng = random.Random(seed)
    pts = []
    for i in range(n):
        kind = i % 5
        if kind == 0:    # near the antimeridian
            pts.append((rng.uniform(-30, 30), rng.choice([-1, 1]) * rng.uniform(178, 180)))
        elif kind == 1:  # near a pole
            pts.append((rng.choice([-1, 1]) * rng.uniform(85, 90), rng.uniform(-180, 180)))
        else:
            pts.append((rng.uniform(-90, 90), rng.uniform(-180, 180)))
    return pts


def test_nearest_neighbours_match_brute_force(spark):
    pts = random_points(40, 1)
    cands = random_points(300, 2) + [pts[3], pts[3]]  # two candidates on one point
    p_df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)],
                                 "point_id long, lat double, lon double")
    c_df = spark.createDataFrame([(1000 + i, a, b) for i, (a, b) in enumerate(cands)],
                                 "cand_id long, lat double, lon double")
    got = {(r.point_id, r.rank): r.cand_id
           for r in nearest_neighbours(p_df, c_df, 3).collect()}
    for i, p in enumerate(pts):
        best = sorted((haversine(p, c), 1000 + j) for j, c in enumerate(cands))[:3]
        assert [got[(i, k + 1)] for k in range(3)] == [cid for _, cid in best]


def test_nearest_excluding_self_with_few_candidates(spark):
    pts = [(0.0, 0.0), (0.0, 1.0), (0.0, 3.0)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)],
                               "point_id long, lat double, lon double")
    got = nearest_neighbours(df, df.withColumnRenamed("point_id", "cand_id"), 5,
                             exclude_self=True)
    rows = sorted((r.point_id, r.rank, r.cand_id) for r in got.collect())
    assert rows == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 1), (2, 2, 0)]


@pytest.mark.parametrize("radius, spread", [(25.0, 2.0), (12.0, 2.0), (40.0, 0.3)])
def test_links_connect_what_all_pairs_do(spark, radius, spread):
    rng = random.Random(5)
    pts = [(rng.uniform(10, 10 + spread), rng.uniform(20, 20 + spread)) for _ in range(150)]
    pts += [pts[0], pts[0], (11.0, 179.99), (11.0, -179.99)]  # repeated; across the antimeridian
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)],
                               "point_id long, lat double, lon double")
    links = links_within(df, radius).collect()
    # Far fewer than the pairs in reach, of which the densest case has all 11,000.
    assert len(links) < 10 * len(pts)
    comps = connected_components(df.select("point_id"), spark.createDataFrame(links), node="point_id")
    assert {r.point_id: r.component for r in comps.collect()} == plain_components(
        pts, lambda i, j: haversine(pts[i], pts[j]) <= radius)


def test_two_crowds_just_apart_stay_apart(spark):
    # Their nearest points are 10.0 km apart, most others farther.
    km = math.degrees(1 / EARTH_RADIUS_KM)
    pts = [(side * (5 + i % 20 / 10) * km, i * km / 50) for i in range(100) for side in (-1, 1)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)],
                               "point_id long, lat double, lon double")
    for radius, groups in ((9.99, 2), (10.01, 1)):
        edges = links_within(df, radius)
        comps = connected_components(df.select("point_id"), edges, node="point_id")
        assert comps.select("component").distinct().count() == groups


def test_neighbours_in_and_around_a_crowded_city(spark):
    rng = random.Random(9)
    city = [(48 + rng.gauss(0, 0.01), 11 + rng.gauss(0, 0.01)) for _ in range(1500)]
    pts = city + [(48.5, 11.5), (48.6, 11.2), (-48.0, -169.0)] + random_points(40, 4)
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)],
                               "point_id long, lat double, lon double")
    found = nearest_neighbours(df, df.withColumnRenamed("point_id", "cand_id"), 3, exclude_self=True)
    got = {(r.point_id, r.rank): r.cand_id for r in found.collect()}
    assert len(got) == 3 * len(pts)
    for i in [*range(0, 1500, 25), *range(1500, len(pts))]:
        best = sorted((haversine(pts[i], c), j) for j, c in enumerate(pts) if j != i)[:3]
        assert [got[(i, k + 1)] for k in range(3)] == [j for _, j in best]


def test_point_in_polygon_even_odd_with_hole(spark):
    ring = [(0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10)]

    def rings(*rs):
        return [[{"lon": float(x), "lat": float(y)} for x, y in r] for r in rs]

    zones = spark.createDataFrame(
        [(1, "Zone/L", rings(ring)), (2, "Zone/Hole", rings([(20, 0), (30, 0), (30, 10), (20, 10)],
                                                            [(22, 2), (28, 2), (28, 8), (22, 8)])),
         (3, "Zone/Inner", rings([(23, 3), (27, 3), (27, 7), (23, 7)])),
         (4, "Zone/Overlap", rings(ring))],
        "zone_id long, tz string, rings array<array<struct<lon:double,lat:double>>>")
    pts = [(1, 2.0, 2.0), (2, 8.0, 2.0), (3, 4.0, 2.0), (4, 8.0, 8.0), (5, 25.0, 25.0),
           (6, 5.0, 25.0), (7, 1.0, 21.0), (8, 50.0, 50.0)]
    df = spark.createDataFrame(pts, "point_id long, lat double, lon double")
    got = {r.point_id: r.tz for r in containing_polygon(df, zones).collect()}
    assert got == {1: "Zone/L", 2: "Zone/L", 3: "Zone/L", 6: "Zone/Inner", 7: "Zone/Hole"}


def plain_inside(rings, x, y):
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                inside = not inside
    return inside


def test_point_in_a_continent_with_a_ragged_coast(spark):
    rng = random.Random(21)
    coast = []
    for n in range(2500):  # many edges within one cell, a few across several
        angle, far = 2 * math.pi * n / 2500, 55 + rng.uniform(-3, 3) - 25 * (n % 500 == 0)
        coast.append((far * math.cos(angle) * 1.6, far * math.sin(angle)))
    lake = [(-10.0, -10.0), (14.0, -10.0), (14.0, 6.0), (-10.0, 6.0)]  # on cell borders
    island = [(-2.0, -2.0), (3.5, -2.0), (0.5, 3.0)]
    shapes = {7: [coast, lake], 3: [island], 9: [[(100.2, 60.2), (100.4, 60.2), (100.3, 60.5)]], 11: [[]]}
    zones = spark.createDataFrame(
        [(name, f"Zone/{name}", [[{"lon": x, "lat": y} for x, y in ring] for ring in rings])
         for name, rings in shapes.items()],
        "zone_id long, tz string, rings array<array<struct<lon:double,lat:double>>>")
    pts = [(rng.uniform(-100, 110), rng.uniform(-70, 70)) for _ in range(3000)]
    pts += [(100.3, 60.3), (0.0, 0.0), (50.0, 0.0)]
    df = spark.createDataFrame([(i, y, x) for i, (x, y) in enumerate(pts)], "point_id long, lat double, lon double")
    want = {i: min(found) for i, (x, y) in enumerate(pts)
            if (found := [name for name, rings in shapes.items() if plain_inside(rings, x, y)])}
    for cell in (2.0, 7.3):
        got = {r.point_id: r.zone_id for r in containing_polygon(df, zones, cell_deg=cell).collect()}
        assert got == want


@pytest.mark.parametrize("k", [1, 5])
def test_nearest_on_real_tables_is_exact(spark, data_root, k):
    base = f"{data_root}/sf0.1"
    stations = spark.read.parquet(f"{base}/stations.parquet").where(
        "latitude IS NOT NULL AND longitude IS NOT NULL")
    places = spark.read.parquet(f"{base}/places.parquet")
    pts = [(r.station_id, r.latitude, r.longitude) for r in stations.collect()]
    cands = [(r.place_id, r.latitude, r.longitude) for r in places.collect()]
    got = nearest_neighbours(
        stations.selectExpr("station_id AS point_id", "latitude AS lat", "longitude AS lon"),
        places.selectExpr("place_id AS cand_id", "latitude AS lat", "longitude AS lon"), k)
    got = {(r.point_id, r.rank): r.cand_id for r in got.collect()}
    for sid, la, lo in pts:
        best = sorted((haversine((la, lo), (a, b)), pid) for pid, a, b in cands)[:k]
        assert [got[(sid, i + 1)] for i in range(k)] == [pid for _, pid in best]


def test_components_of_a_long_shuffled_chain(spark):
    order = list(range(3000))
    random.Random(11).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    found = connected_components(spark.range(3001), edges).collect()
    assert {r.component for r in found if r.id < 3000} == {0}
    assert [r.component for r in found if r.id == 3000] == [3000]
