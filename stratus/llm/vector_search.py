"""Nearest neighbours by inner product on robust-pruned directed graphs.

Vectors are dealt into shards of bounded size. In each a graph is grown: a
greedy search from one entry point proposes neighbours for every vector, and
robust pruning keeps those that aren't much nearer to an already kept one than
to the vector itself. What remains are short edges and a few long ones, along
which a beam search gets from the entry to any query's surroundings quickly.
All searches of a step run together as array operations.

One more component makes all vectors of a shard equally long, which turns the
largest inner product into the smallest distance. Equal vectors share a node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.session import materialise

NEIGHBOURS = 20
#: Vectors of a shard, on average, and queries searched together.
SHARD_VECTORS, QUERY_BLOCK = 8192, 4096
#: Edges of a node; nodes that a search keeps in view while building and while querying.
EDGES, BUILD_BEAM, BEAM = 32, 64, 160
#: How much nearer to a kept neighbour a candidate may be before it is dropped.
RELAXED = 1.2
#: Vectors inserted into the graph at a time.
BATCH = 512


def beam_search(
    nodes: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes met per query, best first, with their inner products.

    Every step opens each query's two best nodes that are still closed. Missing
    entries are -1.
    """
    count, rows = len(queries), np.arange(len(queries))[:, None]
    found = np.full((count, width), -1)
    scores = np.full((count, width), -np.inf, dtype=np.float32)
    closed = np.zeros((count, width), dtype=bool)
    met = np.zeros((count, len(nodes)), dtype=bool)
    found[:, 0], scores[:, 0] = entry, queries @ nodes[entry]
    closed[:, 0], met[:, entry] = True, True
    active = np.arange(count)
    while len(active):
        at = rows[: len(active)]
        own = closed[active]
        chosen = np.argsort(~own, axis=1, kind="stable")[:, :2]  # the first closed ones
        ready = own[at, chosen]
        own[at, chosen] = False
        opened = np.where(ready, found[active][at, chosen], -1)
        near = np.where(opened[:, :, None] >= 0, edges[opened], -1).reshape(len(active), -1)
        near.sort(axis=1)
        fresh = (near >= 0) & ~met[active[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        which, place = np.nonzero(fresh)
        new = near[which, place]
        met[active[which], new] = True
        value = np.full(near.shape, -np.inf, dtype=np.float32)
        value[which, place] = np.einsum("ij,ij->i", nodes[new], queries[active[which]])
        ids = np.concatenate([found[active], np.where(fresh, near, -1)], axis=1)
        value = np.concatenate([scores[active], value], axis=1)
        own = np.concatenate([own, fresh], axis=1)
        best = np.argpartition(-value, width - 1, axis=1)[:, :width]
        best = best[at, np.argsort(-value[at, best], axis=1, kind="stable")]
        found[active], scores[active], closed[active] = ids[at, best], value[at, best], own[at, best]
        active = active[closed[active].any(axis=1)]
    return found, scores


def robust_prune(nodes: np.ndarray, own: np.ndarray, candidates: np.ndarray, top: float) -> np.ndarray:
    """For each node of ``own`` up to ``EDGES`` of its candidates, near ones and diverse.

    ``top`` is the squared length of all nodes, so ``top - a @ b`` is half their
    squared distance. Missing entries are -1.
    """
    count = len(own)
    candidates = np.sort(candidates, axis=1)
    repeated = np.zeros(candidates.shape, dtype=bool)
    repeated[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
    usable = (candidates >= 0) & ~repeated & (candidates != own[:, None])
    vectors = nodes[candidates]
    distance = top - np.einsum("ncd,nd->nc", vectors, nodes[own])
    between = top - vectors @ vectors.transpose(0, 2, 1)
    kept = np.full((count, EDGES), -1)
    rows = np.arange(count)
    for edge in range(EDGES):
        nearest = np.where(usable, distance, np.inf).argmin(axis=1)
        some = usable[rows, nearest]
        if not some.any():
            break
        kept[some, edge] = candidates[rows, nearest][some]
        # Half squared distances, so the relaxation counts twice.
        usable &= RELAXED**2 * between[rows, nearest] > distance
        usable[rows, nearest] = False
    return kept


def build_graph(nodes: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Edges of every node (-1 where there are fewer) and the entry point."""
    count = len(nodes)
    rng = np.random.default_rng(seed)
    top = float((nodes[0] ** 2).sum())
    entry = int((nodes @ nodes.mean(axis=0)).argmax())
    edges = np.full((count, EDGES), -1)
    order = rng.permutation(count)
    order = np.concatenate([[entry], order[order != entry]])
    done, size = 1, 32
    while done < count:
        # Each batch searches the graph of those before it, so batches start small.
        batch = order[done : done + size]
        found, _ = beam_search(nodes, edges, entry, nodes[batch], BUILD_BEAM)
        others = np.broadcast_to(batch, (len(batch), len(batch)))[:, : EDGES]
        edges[batch] = robust_prune(nodes, batch, np.hstack([found, others]), top)
        _link_back(nodes, edges, batch, top)
        done += len(batch)
        size = min(max(size, done // 4), BATCH)
    return edges, entry


def _link_back(nodes: np.ndarray, edges: np.ndarray, batch: np.ndarray, top: float) -> None:
    """Let the new nodes' neighbours point back at them, pruning where there is no room."""
    sources = np.repeat(batch, EDGES)
    targets = edges[batch].reshape(-1)
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    changed, starts, counts = np.unique(targets, return_index=True, return_counts=True)
    for first in range(0, len(changed), BATCH):
        part = slice(first, first + BATCH)
        widest = int(counts[part].max())
        new = np.full((len(changed[part]), widest), -1)
        for row, (start, count) in enumerate(zip(starts[part], counts[part], strict=True)):
            new[row, :count] = sources[start : start + count]
        edges[changed[part]] = robust_prune(
            nodes, changed[part], np.hstack([edges[changed[part]], new]), top)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """List values of one length as rows of doubles."""
    column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def _level(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes all of them equally long."""
    squares = (vectors**2).sum(axis=1)
    more = np.sqrt(np.maximum(squares.max() - squares, 0))
    return np.hstack([vectors, more[:, None]]).astype(np.float32)


def _index(table: pa.Table) -> pa.Table:
    """One row with the graph of a shard; ``owners`` gives each id's node."""
    table = table.sort_by("id")
    vectors, owners = np.unique(_matrix(table.column("vector")), axis=0, return_inverse=True)
    edges, entry = build_graph(_level(vectors))
    ids = table.column("id").combine_chunks()
    return pa.table({
        "dims": pa.array([vectors.shape[1]], pa.int32()),
        "shard": table.column("shard").slice(0, 1),
        "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
        "owners": pa.array([owners.reshape(-1).astype(np.int32).tobytes()]),
        "vectors": pa.array([vectors.tobytes()]),
        "edges": pa.array([edges.astype(np.int32).tobytes()]),
        "entry": pa.array([entry], pa.int32()),
    })


def _search(k: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        kinds = queries.schema.field("id").type
        if not index.num_rows or not queries.num_rows:
            return pa.table({
                "query": pa.array([], kinds), "id": pa.array([], kinds), "score": pa.array([], pa.float64())})
        row = {name: index.column(name)[0] for name in index.column_names}
        dims = row["dims"].as_py()
        vectors = np.frombuffer(row["vectors"].as_py()).reshape(-1, dims)
        owners = np.frombuffer(row["owners"].as_py(), dtype=np.int32)
        edges = np.frombuffer(row["edges"].as_py(), dtype=np.int32).reshape(len(vectors), -1)
        ids = row["ids"].values
        wanted = _matrix(queries.column("vector"))
        beam = max(BEAM, 2 * (k + 1))
        if len(vectors) <= beam:  # the beam would hold every node
            found = np.broadcast_to(np.arange(len(vectors)), (len(wanted), len(vectors)))
        else:
            level = np.hstack([wanted, np.zeros((len(wanted), 1))]).astype(np.float32)
            found, _ = beam_search(_level(vectors), edges, row["entry"].as_py(), level, beam)
        # A node's ids stand together, smallest first; more than k besides the query's own can't win.
        order = np.argsort(owners, kind="stable")
        bounds = np.searchsorted(owners[order], np.arange(len(vectors) + 1))
        rows, places, scores = [], [], []
        for query, (vector, near) in enumerate(zip(wanted, found, strict=True)):
            near = near[near >= 0]
            value = (vectors[near] * vector).sum(axis=1)
            best = np.argsort(-value, kind="stable")
            if len(best) > k + 1:  # ties with the last one stay
                best = best[value[best] >= value[best[k]]]
            for node in best:
                own = order[bounds[near[node]] : bounds[near[node] + 1]][: k + 1]
                rows.extend([query] * len(own))
                places.extend(own.tolist())
                scores.extend([value[node]] * len(own))
        return pa.table({
            "query": queries.column("id").take(pa.array(rows, pa.int64())),
            "id": ids.take(pa.array(places, pa.int64())),
            "score": pa.array(scores, pa.float64())})

    return search


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """For the rows where ``is_query`` holds, the ``k`` other rows with the largest inner product.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, computed in
    double precision on the vectors as given; ties go to the smaller id. The
    search is approximate: it finds about 99 of 100 true neighbours. Rows
    without an id or vector, zero vectors, and vectors with null or non-finite
    components take no part. Only vectors of equal length are compared, and rows
    that share an id count as one.

    Queries are searched in blocks, each in every shard.
    """
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(
        F.col(id_col).isNotNull() & finite & F.exists(F.col(vector_col), lambda x: x != 0)).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
        F.size(vector_col).alias("dims"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    total, asked = usable.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-total // shard_vectors) or 1, -(-asked // QUERY_BLOCK) or 1
    id_type = usable.schema["id"].dataType
    dealt = usable.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    index = materialise(dealt.select("id", "vector", "dims", "shard").groupBy("dims", "shard").applyInArrow(
        _index, T.StructType([
            T.StructField("dims", T.IntegerType()),
            T.StructField("shard", T.IntegerType()),
            T.StructField("ids", T.ArrayType(id_type)),
            T.StructField("owners", T.BinaryType()),
            T.StructField("vectors", T.BinaryType()),
            T.StructField("edges", T.BinaryType()),
            T.StructField("entry", T.IntegerType()),
        ])))
    keys = ["dims", "shard", "block"]
    queries = usable.where("is_query").select(
        "id", "vector", "dims",
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"))
    indexes = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = indexes.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        _search(k), T.StructType([
            T.StructField("query", id_type), T.StructField("id", id_type),
            T.StructField("score", T.DoubleType())]))
    nearest_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (
        found.where("query != id").groupBy("query", "id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every twentieth row of ``embeddings`` among the whole table."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
