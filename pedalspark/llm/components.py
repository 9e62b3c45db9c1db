"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalspark.session import checkpointed


def _stars(edges: DataFrame) -> DataFrame:
    """One round: point larger neighbours of every node at its smallest one, then smaller ones too."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    large = (
        both.join(least, "a")
        .filter("b > a")
        .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
    )
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: ``node, component``.

    ``links`` has two columns of node ids. Nodes are regrouped around their smallest neighbours until
    nothing changes, which takes few rounds even for long chains. Neighbours are aggregated before
    every shuffle, so a node with a large share of all links isn't gathered anywhere. Each round is
    checkpointed in the shared folder.
    """
    one, other = links.columns
    edges = checkpointed(
        links.filter(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
        .distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        # Few links need few tasks, and so few shuffle files.
        parts = min(edges.rdd.getNumPartitions(), 1 + state[0] // 100_000)
        before, edges = state, checkpointed(_stars(edges.coalesce(parts)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
