"""Distributed spatial joins: exact k-nearest neighbours, links within a radius
and point-in-polygon lookup.

Points lie on the unit sphere in 3-D, cut into cubes that split further where
needed, so nothing special happens at the poles or across the antimeridian.

Nearest neighbours descend from large cubes to small ones. A cube's bounding
box says how near and how far its candidates can be. Once the boxes that surely
lie within some distance hold ``k`` candidates, boxes beyond it are left out.
Only a few cubes per point remain at each step, in a crowded city as in an
empty sea, and only their candidates are compared.

Polygons become a grid of cells, each wholly inside a zone or cut by its edge. A
point joins the cells first; only in a cut cell does the exact even-odd test run,
against the edges that reach the point's grid row.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.geo import chord_for_km, haversine_km, unit_vector
from stratus.operators.joins import join_dimension
from stratus.session import materialise

_AXES = ("_ux", "_uy", "_uz")
#: Candidates in a cube that are compared rather than split further.
_CUBE_CANDIDATES = 256
#: Edges of the cubes from one step of the search to the next; the smallest are about 12 m.
_EDGES = [2.0 ** -(2 * step + 1) for step in range(10)]
#: Edge of the eight cubes around the centre, where the search starts.
_EIGHTH = 2.0
#: Room for rounding errors when squared chords are compared.
_SLACK = 1e-14


def _with_unit(df: DataFrame, lat: str, lon: str) -> DataFrame:
    return df.withColumns(dict(zip(_AXES, unit_vector(lat, lon))))


def _cube(edge: float) -> Column:
    return F.struct(*[F.floor(F.col(axis) / F.lit(edge)).alias(axis[-1]) for axis in _AXES])


def _box() -> list[Column]:
    return [bound(axis).alias(f"{name}{axis[-1]}")
            for axis in _AXES for name, bound in (("_lo", F.min), ("_hi", F.max))]


def _square_sum(parts: list[Column]) -> Column:
    return sum((part * part for part in parts[1:]), parts[0] * parts[0])


def nearest_neighbours(
    points: DataFrame,
    candidates: DataFrame,
    k: int,
    point_id: str = "point_id",
    cand_id: str = "cand_id",
    payload: tuple[str, ...] = (),
    exclude_self: bool = False,
) -> DataFrame:
    """The ``k`` nearest candidates of every point, exactly.

    ``points`` has (point_id, lat, lon) and ``candidates`` (cand_id, lat, lon,
    *payload); all coordinates in degrees and non-null. Distance is the
    haversine great-circle distance; equal distances go to the smaller
    candidate id. With ``exclude_self`` a candidate with the point's own id is
    skipped. Returns point_id, rank (1-based), cand_id, distance_km, *payload.
    """
    wanted = k + 1 if exclude_self else k
    # Candidates at one exact position are equally distant from any point, so
    # only the smallest ids there can ever be chosen.
    cands = (candidates.select(F.col(cand_id).alias("_cid"), "lat", "lon", *payload)
             .withColumn("_pos_rank", F.row_number().over(
                 Window.partitionBy("lat", "lon").orderBy("_cid")))
             .where(F.col("_pos_rank") <= wanted).drop("_pos_rank"))
    cands = materialise(_with_unit(
        cands.withColumnsRenamed({"lat": "_clat", "lon": "_clon"}), "_clat", "_clon"))
    fullest = {row["step"]: row["n"] for row in cands.select(F.posexplode(
        F.array(*[_cube(edge) for edge in _EDGES])).alias("step", "_in")).groupBy(
        "step", "_in").count().groupBy("step").agg(F.max("count").alias("n")).collect()}
    steps = next((step for step in range(len(_EDGES))
                  if fullest.get(step, 0) <= _CUBE_CANDIDATES), len(_EDGES) - 1)

    # Points at one position have the same neighbours and are searched once.
    places = _with_unit(points.select(F.col("lat").alias("_plat"), F.col("lon").alias("_plon")).distinct(),
                        "_plat", "_plon")
    place = Window.partitionBy("_plat", "_plon")
    left = places.withColumn("_in", F.explode(F.array(*[
        F.struct(*[F.lit(at).cast("long").alias(axis) for axis, at in zip("xyz", eighth)])
        for eighth in itertools.product((-1, 0), repeat=3)])))
    for step in range(steps + 1):
        parent = _cube(_EDGES[step - 1] if step else _EIGHTH)
        cubes = cands.groupBy(parent.alias("_in"), _cube(_EDGES[step]).alias("_cube")).agg(
            F.count("*").alias("_n"), *_box())
        if step == 0:
            cubes = F.broadcast(cubes)  # 5 x 5 x 5 cubes hold the whole sphere
        boxes = [(F.col(axis), F.col(f"_lo{axis[-1]}"), F.col(f"_hi{axis[-1]}")) for axis in _AXES]
        left = left.join(cubes, "_in").withColumns({
            "_near": _square_sum([F.greatest(lo - u, u - hi, F.lit(0.0)) for u, lo, hi in boxes]),
            "_far": _square_sum([F.greatest(hi - u, u - lo) for u, lo, hi in boxes]),
        }).withColumn("_within", F.sum("_n").over(place.orderBy("_far"))).withColumn(
            "_reach", F.min(F.when(F.col("_within") >= wanted, F.col("_far"))).over(place)).where(
            F.col("_reach").isNull() | (F.col("_near") <= F.col("_reach") * (1 + 1e-9) + _SLACK)).select(
            "_plat", "_plon", *_AXES, F.col("_cube").alias("_in"))
    found = left.drop(*_AXES).join(cands.withColumn("_in", _cube(_EDGES[steps])), "_in").withColumn(
        "distance_km", haversine_km("_plat", "_plon", "_clat", "_clon"))
    nearest = Window.orderBy("distance_km", "_cid")
    found = found.withColumn("rank", F.row_number().over(
        nearest.partitionBy("_plat", "_plon"))).where(F.col("rank") <= wanted)
    found = points.select(F.col(point_id).alias("_pid"), F.col("lat").alias("_plat"),
                          F.col("lon").alias("_plon")).join(found, ["_plat", "_plon"])
    if exclude_self:
        found = found.where(F.col("_pid") != F.col("_cid")).withColumn(
            "rank", F.row_number().over(nearest.partitionBy("_pid"))).where(F.col("rank") <= k)
    return found.select(
        F.col("_pid").alias(point_id), F.col("rank").cast("int").alias("rank"),
        F.col("_cid").alias(cand_id), "distance_km", *payload)


def links_within(points: DataFrame, radius_km: float, point_id: str = "point_id",
                 group: str | None = None) -> DataFrame:
    """Links (a, b) that connect the same points as all pairs at most ``radius_km`` apart.

    Points in a cube that is no wider than the radius are linked to its
    smallest id. Two cubes need one link, if any of their points are near
    enough: one point of each is tried, and only cubes that this leaves
    undecided are split and tried again. A crowd thus gives about as many links
    as it has points. With ``group`` only points that agree in this column are
    linked; a point may be in several groups.
    """
    chord = max(chord_for_km(radius_km), 1e-9)
    edge = chord / math.sqrt(3) * (1 - 1e-9)
    pts = _with_unit(points.select(
        F.col(point_id).alias("_id"), (F.col(group) if group else F.lit(0)).alias("_group"),
        "lat", "lon"), "lat", "lon")
    pts = materialise(pts)

    def cubes(edge: float, side: str, parent: float | None = None) -> DataFrame:
        keys = {"_group": F.col("_group"), f"{side}_cube": _cube(edge)}
        if parent:
            keys[f"{side}_parent"] = _cube(parent)
        found = pts.groupBy(*[key.alias(name) for name, key in keys.items()]).agg(
            F.min_by(F.struct(F.col("_id").alias("id"), "lat", "lon"), "_id").alias(f"{side}_one"), *_box())
        return found.withColumnsRenamed({
            f"{end}{axis}": f"{side}{end}{axis}" for end in ("_lo", "_hi") for axis in "xyz"})

    def judged(pairs: DataFrame) -> DataFrame:
        a, b = F.col("a_one"), F.col("b_one")
        lo, hi = ({side: [F.col(f"{side}{end}{axis}") for axis in "xyz"] for side in "ab"}
                  for end in ("_lo", "_hi"))
        gap = _square_sum([F.greatest(a_lo - b_hi, b_lo - a_hi, F.lit(0.0)) for a_lo, a_hi, b_lo, b_hi
                           in zip(lo["a"], hi["a"], lo["b"], hi["b"])])
        spread = sum((h - low for side in "ab" for h, low in zip(hi[side], lo[side])), F.lit(0.0))
        near = haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]) <= F.lit(radius_km)
        return materialise(pairs.select(
            "a", "b", "_group", "a_cube", "b_cube", near.alias("near"),
            (~near & (spread > 0) & (gap <= chord * chord * (1 + 1e-9) + _SLACK)).alias("open")).where(
            "near or open"))

    homes = cubes(edge, "a")
    links = pts.withColumn("a_cube", _cube(edge)).join(homes, ["_group", "a_cube"]).select(
        F.col("a_one.id").alias("a"), F.col("_id").alias("b")).where(F.col("a") != F.col("b"))
    # Points of cubes more than two apart are farther from each other than the radius.
    steps = [step for step in itertools.product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
    around = F.explode(F.array(*[
        F.struct(*[(F.col(f"a_cube.{axis}") + by).alias(axis) for axis, by in zip("xyz", step)])
        for step in steps]))
    pairs = judged(homes.withColumn("b_cube", around).join(cubes(edge, "b"), ["_group", "b_cube"]).withColumns(
        {"a": F.col("a_one.id"), "b": F.col("b_one.id")}))
    while True:
        linked = pairs.where("near").select("a", "b").distinct()
        links = links.unionByName(linked)
        undecided = pairs.where("open").join(linked, ["a", "b"], "left_anti")
        if undecided.isEmpty():
            return links
        undecided = undecided.select("a", "b", "_group", F.col("a_cube").alias("a_parent"),
                                     F.col("b_cube").alias("b_parent"))
        pairs = judged(undecided.join(cubes(edge / 4, "a", edge), ["_group", "a_parent"]).join(
            cubes(edge / 4, "b", edge), ["_group", "b_parent"]))
        edge /= 4


#: Cells of the polygon index, in degrees.
POLYGON_CELL_DEG = 2.0
#: Edges this close to a cell count as cutting it, whichever way they were rounded.
_TOUCH_DEG = 1e-9


def _crosses(edge: Column, x: Column, y: Column) -> Column:
    """Whether a ray from (x, y) towards larger x crosses the edge."""
    at = (edge["x2"] - edge["x1"]) * (y - edge["y1"]) / (edge["y2"] - edge["y1"]) + edge["x1"]
    return F.when((edge["y1"] > y) != (edge["y2"] > y), x < at).otherwise(F.lit(False))


def _is_inside(edges: Column, x: Column, y: Column) -> Column:
    return F.size(F.filter(edges, lambda edge: _crosses(edge, x, y))) % 2 == 1


def _cells_cut(edge: Column, row: Column, cell: float) -> Column:
    """The columns of all cells of a grid row that the edge runs through."""
    def x_at(y: Column) -> Column:
        y = F.greatest(F.least(y, F.greatest(edge["y1"], edge["y2"])), F.least(edge["y1"], edge["y2"]))
        return edge["x1"] + (y - edge["y1"]) * (edge["x2"] - edge["x1"]) / (edge["y2"] - edge["y1"])

    level = edge["y1"] == edge["y2"]
    ends = [F.when(level, edge[end]).otherwise(x_at(y))
            for end, y in (("x1", row * cell), ("x2", (row + 1) * cell))]
    return F.sequence(F.floor((F.least(*ends) - _TOUCH_DEG) / cell),
                      F.floor((F.greatest(*ends) + _TOUCH_DEG) / cell))


def _polygon_rows(zones: DataFrame, cell: float) -> DataFrame:
    """Each zone's edges by grid row: (zone_id, tz, _cy, _edges).

    An edge is in every row it reaches, and a row's edges are all that can
    cross a ray from a point in it.
    """
    edge = """transform(ring, (p, i) -> named_struct(
      'x1', p.lon, 'y1', p.lat,
      'x2', ring[(i + 1) % size(ring)].lon, 'y2', ring[(i + 1) % size(ring)].lat))"""
    edges = zones.select("zone_id", "tz", F.explode("rings").alias("ring")).where(
        F.size("ring") > 1).select("zone_id", "tz", F.explode(F.expr(edge)).alias("edge"))
    low, high = (F.floor((pick("edge.y1", "edge.y2") + by) / cell)
                 for pick, by in ((F.least, -_TOUCH_DEG), (F.greatest, _TOUCH_DEG)))
    return edges.withColumn("_cy", F.explode(F.sequence(low, high))).groupBy("zone_id", "tz", "_cy").agg(
        F.collect_list("edge").alias("_edges"))


def _marked(is_cut: bool):
    return lambda x: F.struct(x.alias("_cx"), F.lit(is_cut).alias("_cut"))


def _polygon_cells(rows: DataFrame, cell: float) -> DataFrame:
    """(_cx, _cy, zone_id, tz, _cut): cells wholly inside a zone, and those its edge cuts.

    No edge runs through the other cells of a row, so each lies inside or
    outside as a whole, and its centre tells which.
    """
    cut = F.array_distinct(F.flatten(F.transform(
        "_edges", lambda edge: _cells_cut(edge, F.col("_cy"), cell))))
    between = F.array_except(F.sequence(F.array_min("_cut"), F.array_max("_cut")), "_cut")
    whole = F.filter(between, lambda x: _is_inside(
        F.col("_edges"), (x + 0.5) * cell, (F.col("_cy") + 0.5) * cell))
    marked = F.concat(*(
        F.transform(cells, _marked(is_cut))
        for cells, is_cut in ((F.col("_cut"), True), (whole, False))))
    return rows.withColumn("_cut", cut).select("zone_id", "tz", "_cy", F.inline(marked))


def containing_polygon(points: DataFrame, zones: DataFrame, point_id: str = "point_id",
                       cell_deg: float = POLYGON_CELL_DEG) -> DataFrame:
    """For each point, the zone whose rings contain it (even-odd over all rings).

    ``points`` has (point_id, lat, lon); ``zones`` (zone_id, tz, rings) with
    plane coordinates x = lon, y = lat and no zone_id twice. When several zones
    contain a point the smallest zone_id wins. Points in no zone are absent from
    the result.

    Most points lie in cells wholly inside a zone and need no geometry. Only
    those in cells that an edge cuts are tested, against that zone's edges in
    their own grid row, so a continent's outline is never compared as a whole.
    """
    rows = materialise(_polygon_rows(zones, cell_deg))
    cells = _polygon_cells(rows, cell_deg)
    placed = points.select(
        F.col(point_id).alias("_pid"), F.col("lon").alias("_px"), F.col("lat").alias("_py"),
        F.floor(F.col("lon") / cell_deg).alias("_cx"), F.floor(F.col("lat") / cell_deg).alias("_cy"))
    near = join_dimension(placed, cells, ["_cx", "_cy"])
    edges = rows.select("zone_id", "_cy", F.lit(True).alias("_cut"), "_edges")
    inside = join_dimension(near, edges, ["zone_id", "_cy", "_cut"], "left").where(
        ~F.col("_cut") | _is_inside(F.col("_edges"), F.col("_px"), F.col("_py")))
    return inside.groupBy("_pid").agg(
        F.min_by(F.struct("zone_id", "tz"), "zone_id").alias("z")).select(
        F.col("_pid").alias(point_id), F.col("z.zone_id").alias("zone_id"),
        F.col("z.tz").alias("tz"))
