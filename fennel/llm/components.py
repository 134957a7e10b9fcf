"""Distributed union-find: connected components of an edge table.

Alternates two linear steps until nothing changes. The large step links every larger
neighbour of a node to the node's smallest neighbour; the small step links a node and its
smaller neighbours to the smallest of them. Both are a grouped minimum (combined before
the shuffle) and an equality join (whose skewed partitions Spark can split), so a star
whose centre touches a third of all nodes is spread over many tasks. Each round is written
to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fennel.llm.common import written


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return (both.where(F.col("b") > F.col("a")).join(low, "a")
            .select(F.col("low").alias("a"), "b").where(F.col("a") < F.col("b")).distinct())


def _small_step(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("b").agg(F.min("a").alias("low"))
    moved = edges.join(low, "b")
    return (moved.select(F.col("low").alias("x"), F.col("a").alias("y"))
            .unionByName(low.select(F.col("low").alias("x"), F.col("b").alias("y")))
            .where(F.col("x") < F.col("y")).select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``; the component is its smallest node.

    Self-links and links with a null end are ignored. An empty edge table gives no rows.
    """
    links = (edges.where(F.col(left) != F.col(right))
             .select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b")).distinct())
    links = written(links, "links")

    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = state(links)
    while before[0]:
        links = written(_small_step(_large_step(links)), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
