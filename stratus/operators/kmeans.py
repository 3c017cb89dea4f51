"""Lloyd's k-means with a deterministic start, as distributed DataFrame rounds.

Centres are a k x d matrix (bounded by k, never by the data) held on the
driver between rounds and inlined as literals; assignment is a per-row
expression and the centre update a grouped average, so every round is one
narrow map and one small aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import materialise


def _distances(features: str, centres: list[list[float]]):
    dists = []
    for c in centres:
        arr = F.array(*[F.lit(float(x)) for x in c])
        sq = F.aggregate(F.zip_with(F.col(features), arr, lambda a, b: (a - b) * (a - b)),
                         F.lit(0.0), lambda acc, x: acc + x)
        dists.append(F.sqrt(sq))
    return F.array(*dists)


def _assign(df: DataFrame, features: str, centres) -> DataFrame:
    d = _distances(features, centres)
    # array_position finds the first minimum, so ties go to the lower index.
    return df.withColumn("_d", d).withColumn(
        "cluster", (F.array_position("_d", F.array_min("_d")) - 1).cast("int")).withColumn(
        "distance", F.array_min("_d")).drop("_d")


def _update(assigned: DataFrame, features: str, centres, dims: int):
    rows = assigned.groupBy("cluster").agg(
        *[F.avg(F.col(features)[i]).alias(f"c{i}") for i in range(dims)]).collect()
    new = [list(c) for c in centres]
    for r in rows:
        new[r["cluster"]] = [r[f"c{i}"] for i in range(dims)]
    return new


def kmeans_fixed_start(df: DataFrame, id_col: str, features: str, k: int,
                       max_rounds: int = 50) -> DataFrame:
    """Cluster rows of equal-length feature arrays; start from the k smallest ids.

    Stops when no assignment changes or after ``max_rounds``. Empty clusters
    keep their centre. Returns id, cluster (0-based, in start order) and the
    distance to the final centre.
    """
    points = materialise(df.select(id_col, features))
    start = points.orderBy(id_col).limit(k).collect()
    if not start:
        return points.select(id_col, F.lit(0).alias("cluster"),
                             F.lit(0.0).alias("distance")).limit(0)
    centres = [list(r[features]) for r in start]
    dims = len(centres[0])
    previous = None
    assigned = None
    for _ in range(max_rounds):
        assigned = materialise(_assign(points, features, centres).select(
            id_col, features, "cluster"))
        if previous is not None:
            changed = assigned.alias("a").join(previous.alias("p"), id_col).where(
                F.col("a.cluster") != F.col("p.cluster")).limit(1).count()
            if changed == 0:
                break
        centres = _update(assigned, features, centres, dims)
        previous = assigned
    dist = F.element_at(_distances(features, centres), F.col("cluster") + 1)
    return assigned.select(id_col, "cluster", dist.alias("distance"))
