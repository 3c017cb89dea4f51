"""Connected components of an edge list, by alternating star contractions.

Every round has two steps. In the first, each node hands its larger
neighbours over to its smallest neighbour; in the second, its smaller ones.
Components keep their nodes in both, and shrink to stars around their smallest
node in a number of rounds that grows with the logarithm of the component, so
long chains need only a few. The loop ends when a round changes nothing.

Links are checkpointed to the shared folder each round: the lineage stays
short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import materialise


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    smallest = both.groupBy("high").agg(F.min("low").alias("_low")).select(
        F.col("high").alias("_node"), F.least("high", "_low").alias("_smallest"))
    # A link as seen from its smaller end: that node passes the larger end on.
    return links.join(smallest, F.col("low") == F.col("_node")).select(
        "high", F.col("_smallest").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("_smallest"))
    passed_on = links.join(smallest, "high").where(F.col("low") != F.col("_smallest")).select(
        F.col("low").alias("high"), F.col("_smallest").alias("low"))
    return passed_on.unionByName(smallest.withColumnRenamed("_smallest", "low")).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def component_stars(edges: DataFrame) -> DataFrame:
    """(high, low): every linked node but the smallest, with its component's smallest node.

    ``edges`` has columns ``a`` and ``b``; direction, repeats, loops and nulls do not matter.
    """
    links = materialise(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    before = _digest(links)
    while before[0]:
        links = materialise(_small_star(_large_star(links)))
        after = _digest(links)
        if after == before:
            break
        before = after
    return links


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """(node, component) where component is the smallest node id of its component.

    ``nodes`` has the column ``node``; ``edges`` has columns ``a`` and ``b``.
    """
    stars = component_stars(edges)
    return nodes.select(node).join(stars, F.col(node) == F.col("high"), "left").select(
        node, F.coalesce("low", node).alias("component"))
