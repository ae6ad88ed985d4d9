"""Connected components of a node graph, by label propagation in Spark.

Each node starts labelled with itself; every round a node takes the least
label among itself and its neighbours, then jumps to its label's label. Labels
only decrease and always name a node of the same component, so the fixed
point gives every node its component's least node. Each round is written
to the shared folder, which keeps plans short and lets a lost executor
recompute only the last round. A checkpoint would not do: it keeps the size
estimate of its joins, a product that soon has millions of digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..llm.tables import stored


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)`` and undirected ``edges(src, dst)`` with comparable ids;
    returns (id, component) with component the least id of the component."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = stored(both.where(F.col("src") != F.col("dst")).distinct(), "links")
    labels = stored(vertices.select("id", F.col("id").alias("label")), "labels")
    while True:
        via = (both.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("nl")), "dst")
               .groupBy(F.col("src").alias("id")).agg(F.min("nl").alias("nl")))
        spread = (labels.join(via, "id", "left")
                  .select("id", F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label")))
        jumped = (spread.alias("a").join(spread.alias("b"), F.col("a.label") == F.col("b.id"), "left")
                  .select(F.col("a.id").alias("id"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        new = stored(jumped, "labels")
        changed = new.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old"))
        labels = new
        if changed.limit(1).count() == 0:
            break
    return labels.withColumnRenamed("label", "component")
