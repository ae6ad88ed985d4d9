"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def component_labels(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links(a, b)``; a component is its least id.

    Alternating stars: every node hands its larger neighbours, then its smaller
    ones, to the least neighbour, until each component is one star around its least
    node. A node's least neighbour is found by an aggregate that combines before
    the shuffle, and rounds end when the links stop changing. Each round is written as a
    table: a checkpoint would keep the size estimate of its joins, which multiplies every round.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("n > a").select(F.col("n").alias("a"), "least")
        down = large.where("a != least").select("a", F.col("least").alias("b")).distinct()
        edges = stored(_star(down).select(F.explode(F.array(F.struct(F.col("n").alias("a"), "least"),
                                                            F.struct("a", "least"))).alias("e"))
                       .select("e.a", F.col("e.least").alias("b")).where("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _star(edges: DataFrame) -> DataFrame:
    """``edges(a, b)`` with the least id among a node and its neighbours: (a, n, least)."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return edges.withColumnRenamed("b", "n").join(least, "a")
