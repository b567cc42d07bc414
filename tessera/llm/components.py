"""Connected components of a graph whose links lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``node``, ``neighbour`` and ``least``, the smallest of the node and all its neighbours."""
    least = links.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("least"))
    return links.join(least, "node")


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached from it, for every node that reaches a smaller one.

    Two steps alternate until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Links
    never grow in number, paths shrink to stars in logarithmically many rounds,
    and each round is stored, so a lost executor costs one round at most.
    Nodes without a link to another node are not returned; NULL nodes link nothing.
    """
    pairs = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("neighbour")) \
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    stars, before = materialize(pairs.distinct(), "links"), None
    while True:
        both = stars.union(stars.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour")))
        large = _smallest_neighbour(both).where("neighbour > node") \
            .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")).distinct()
        small = _smallest_neighbour(large)
        small = small.where("neighbour != least").select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour")) \
            .union(small.select("node", F.col("least").alias("neighbour"))).distinct()
        stars = materialize(small, "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "neighbour").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select("node", F.col("neighbour").alias("component"))
        before = now
