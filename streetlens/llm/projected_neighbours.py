"""Nearest neighbours by stable projections to a few dimensions.

A random normal projection of the difference of two vectors has a squared length that,
over their squared distance, follows a chi-square distribution. So neighbours can be
looked for in a kd-tree over a few projected dimensions: candidates come nearest first
there, each is verified on its original vector, and the search ends once a nearer
neighbour would hardly be projected this far away.

The upper levels of the tree cut the corpus into cells that are searched by different
tasks. A query first searches its own cell, which bounds the distance, and then only
those cells that the same test does not rule out.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table

DIMENSIONS = 8
STOP_PROBABILITY = 0.97
CELL_VECTORS = 8_192
SAMPLE_VECTORS = 20_000
LEAF_VECTORS = 64

FOUND = "query_id long, ids array<bigint>, score double"


def chi_square_probability(x: float) -> float:
    """Distribution function for ``DIMENSIONS`` (an even number of) degrees of freedom."""
    half = x / 2
    return 1 - math.exp(-half) * sum(half ** i / math.factorial(i) for i in range(DIMENSIONS // 2))


def _stop_ratio() -> float:
    """Projected over original squared distance at which the test holds."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_probability(middle) < STOP_PROBABILITY else (low, middle)
    return high


STOP_RATIO = _stop_ratio()


def project(vectors: np.ndarray) -> np.ndarray:
    return vectors @ np.random.default_rng(3).standard_normal((vectors.shape[1], DIMENSIONS))


class Cells:
    """The upper levels of the kd-tree: boxes of equal shares of a sample."""

    def __init__(self, sample: np.ndarray, count: int) -> None:
        self.low, self.high = [], []
        self._cut(sample, count, np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _cut(self, points: np.ndarray, count: int, low: np.ndarray, high: np.ndarray) -> None:
        axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
        at = np.median(points[:, axis]) if len(points) else 0.0
        if count < 2 or not (points[:, axis] < at).any():
            self.low.append(low)
            self.high.append(high)
            return
        left, right = high.copy(), low.copy()
        left[axis] = right[axis] = at
        self._cut(points[points[:, axis] < at], count // 2, low, left)
        self._cut(points[points[:, axis] >= at], count // 2, right, high)

    def of(self, points: np.ndarray) -> np.ndarray:
        cells = np.zeros(len(points), np.int32)
        for i, (low, high) in enumerate(zip(self.low, self.high)):
            cells[((points >= low) & (points < high)).all(axis=1)] = i
        return cells

    def squared_distances(self, point: np.ndarray) -> np.ndarray:
        outside = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return (outside * outside).sum(axis=1)


class Tree:
    """kd-tree over projected vectors, with tight boxes around its nodes."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors, self.projected = vectors, project(vectors)
        self.nodes: list[tuple] = []  # low, high, left, right, rows
        self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray) -> int:
        points, here = self.projected[rows], len(self.nodes)
        low, high = points.min(axis=0), points.max(axis=0)
        self.nodes.append((low, high, 0, 0, rows))
        if len(rows) > LEAF_VECTORS:
            order = np.argsort(points[:, np.argmax(high - low)], kind="stable")
            half = len(rows) // 2
            self.nodes[here] = (low, high, self._build(rows[order[:half]]), self._build(rows[order[half:]]), None)
        return here

    def nearest(self, vector: np.ndarray, count: int, bound: float) -> list[tuple[float, int]]:
        """Up to ``count`` (distance, row) pairs; ``bound`` is a distance known to be enough."""
        point, best = project(vector[None])[0], []
        waiting = [(0.0, 0)]
        while waiting:
            squared, node = heapq.heappop(waiting)
            limit = min(bound, -best[0][0]) if len(best) == count else bound
            if squared > STOP_RATIO * limit * limit:
                break
            _, _, left, right, rows = self.nodes[node]
            if rows is None:
                for child in (left, right):
                    low, high = self.nodes[child][:2]
                    outside = np.maximum(np.maximum(low - point, point - high), 0)
                    heapq.heappush(waiting, (float(outside @ outside), child))
                continue
            differences = self.vectors[rows] - vector
            for distance, row in zip(np.sqrt((differences * differences).sum(axis=1)).tolist(), rows.tolist()):
                if len(best) < count:
                    heapq.heappush(best, (-distance, row))
                elif distance < -best[0][0]:
                    heapq.heapreplace(best, (-distance, row))
        return sorted((-d, row) for d, row in best)


def _search(count: int):
    def search(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(points) and len(queries):
            tree, ids = Tree(np.stack(points["vector"]).astype(float)), points["ids"].tolist()
            for query_id, vector, bound in zip(queries["query_id"], queries["vector"], queries["bound"]):
                rows += [(query_id, ids[row], distance)
                         for distance, row in tree.nearest(np.asarray(vector, float), count, bound)]
        return pd.DataFrame(rows, columns=["query_id", "ids", "score"])
    return search


def usable_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, vector) without vectors that are null, zero, not finite or of an unusual length."""
    rows = table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    rows = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` nearest of ``vectors(vec_id, vector)`` for each of ``queries(query_id, vector)``.

    A vector with the query's own id is no candidate. Returns query_id, rank from 1,
    vec_id and score, the Euclidean distance. Equal vectors are indexed once, with as
    many of their least ids as an answer can need.
    """
    least = Window.partitionBy("vector").orderBy("vec_id")
    distinct = cut_lineage(vectors.distinct().withColumn("place", F.row_number().over(least))
                           .where(F.col("place") <= count + 1)
                           .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    total = distinct.count()
    share = min(1.0, 2 * SAMPLE_VECTORS / max(total, 1))
    sample = distinct.sample(share, seed=5).select("vector").limit(SAMPLE_VECTORS).collect()
    points = project(np.array([r["vector"] for r in sample], float)) if sample else np.empty((0, DIMENSIONS))
    cells = Cells(points, 1 << max(total // CELL_VECTORS, 1).bit_length() - 1)

    @F.pandas_udf("int")
    def cell_of(vector: pd.Series) -> pd.Series:
        return pd.Series(cells.of(project(np.stack(vector).astype(float))) if len(vector) else [], dtype="int32")

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for query_id, vector, own, bound in zip(batch["query_id"], batch["vector"], batch["cell"], batch["bound"]):
                near = cells.squared_distances(project(np.asarray(vector, float)[None])[0]) <= STOP_RATIO * bound * bound
                rows += [(query_id, vector, cell, bound) for cell in np.flatnonzero(near) if cell != own]
            yield pd.DataFrame(rows, columns=["query_id", "vector", "cell", "bound"])

    placed = cut_lineage(distinct.withColumn("cell", cell_of("vector")))
    home = cut_lineage(queries.select("query_id", "vector", cell_of("vector").alias("cell"),
                                      F.lit(float("inf")).alias("bound")))
    search = _search(count + 1)

    def searched(visits: DataFrame) -> DataFrame:
        return cut_lineage(placed.groupBy("cell").cogroup(visits.groupBy("cell")).applyInPandas(search, FOUND))

    first = searched(home)
    bounds = first.groupBy("query_id").agg(F.max("score").alias("reach"), F.count(F.lit(1)).alias("held"))
    bound = F.when(F.col("held") > count, F.col("reach")).otherwise(float("inf"))
    known = home.drop("bound").join(bounds, "query_id", "left").withColumn("bound", F.coalesce(bound, F.lit(float("inf"))))
    visits = known.select("query_id", "vector", "cell", "bound").mapInPandas(others, home.schema)
    found = first.unionByName(searched(visits)).select("query_id", F.explode("ids").alias("vec_id"), "score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest vectors of each vector whose id is divisible by ``every``."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    queries = vectors.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "vector")
    return nearest_vectors(vectors, queries)
