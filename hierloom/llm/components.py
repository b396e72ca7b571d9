"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hierloom.llm.storage import store


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the least node reachable from every node that has a link.

    ``links`` holds undirected pairs; repeats, self-links and pairs with a NULL
    are allowed and change nothing.  Nodes without a link to another node are
    not listed.  Each round points nodes at smaller neighbours, first for all
    larger neighbours of a node, then among its smaller ones, so the number of
    rounds grows with the logarithm of the longest path.  Every round is written
    to the shared folder; the driver only learns whether any pair is left to contract.
    """
    pairs = store(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct(),
        "links",
    )
    while not _all_resolved(pairs):
        pairs = store(_point_smaller(_point_larger(pairs)), "links")
    return pairs


def _point_larger(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node of its neighbourhood."""
    both = pairs.unionByName(pairs.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("component") > F.col("node"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
    )


def _point_smaller(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = pairs.groupBy("node").agg(F.min("component").alias("least"))
    moved = (
        pairs.join(least, "node")
        .where(F.col("component") != F.col("least"))
        .select(F.col("component").alias("node"), F.col("least").alias("component"))
    )
    return moved.unionByName(least.withColumnRenamed("least", "component")).distinct()


def _all_resolved(pairs: DataFrame) -> bool:
    """Whether every node points at one component, and no component points further."""
    ends = pairs.select("node", F.lit(1).alias("points")).unionByName(
        pairs.select(F.col("component").alias("node"), F.lit(0).alias("points"))
    )
    open_ends = (
        ends.groupBy("node")
        .agg(F.sum("points").alias("out"), F.min("points").alias("least"))
        .where((F.col("out") > 1) | ((F.col("out") == 1) & (F.col("least") == 0)))
    )
    return open_ends.isEmpty()
