"""Near-duplicate vectors, found by the signs of their coordinates under random rotations.

A vector is kept as four bits a dimension: its signs under four random rotations. Turned
back and divided by a stored correction factor, two of the rotations give an estimate of
the vector that is right on average, and the other two another one with an independent
error. So the codes of two vectors estimate their inner product without bias, and tell
how far off the estimate may be. Only pairs that may be near by that bound are compared
on their vectors.

* Vectors meet in buckets of equal bits, in as many tables as near pairs need to meet in
  at least one of them. Codes are shuffled, not vectors. Members of one batch that crowd
  a bucket and lie close to one of them are tied to it and stay behind.
* Pairs that may be near connect vectors to clusters. Inside a cluster, all members within
  half the greatest angle of its first vector are near each other, and are counted without
  any comparison. What is left is compared in blocks, each by a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import component_labels
from .tables import stored

LEAST_COSINE = 0.95
MISSED_PAIRS = 1e-5  # share of pairs just at the limit that meet in no table
DEVIATIONS = 5.0  # of the estimate, that still let a pair be near
CROWDED = 32
BLOCK_VECTORS = 2_048
ROWS_AT_ONCE = 50_000
MARGIN = 1e-6

CODES = "bucket long, vec_id long, code binary, wide boolean, tied_to long"


@lru_cache(maxsize=8)
def rotations(dimensions: int) -> np.ndarray:
    """Four random rotations, as (4, dimensions, dimensions)."""
    draw = np.random.default_rng(dimensions)
    return np.stack([np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0] for _ in range(4)]).astype(np.float32)


def _turned_back(signs: np.ndarray) -> np.ndarray:
    """Sums of the sign vectors of either half of the rotations, turned back: (2, rows, dimensions)."""
    dimensions = signs.shape[1] // 4
    matrix = rotations(dimensions).reshape(-1, dimensions)
    half = 2 * dimensions
    return np.stack([signs[:, :half] @ matrix[:half], signs[:, half:] @ matrix[half:]])


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs (1 or 0) and the two correction factors of unit vectors."""
    bits = vectors.astype(np.float32) @ rotations(vectors.shape[1]).reshape(-1, vectors.shape[1]).T > 0
    back = _turned_back(np.where(bits, np.float32(1), np.float32(-1)))
    return bits, np.einsum("hrd,rd->rh", back, vectors).astype(np.float32)


def packed(bits: np.ndarray, factors: np.ndarray) -> list[bytes]:
    """A code per row: the number of bits, the correction factors and the bits."""
    head = np.full((len(bits), 1), bits.shape[1], np.uint32)
    parts = [np.ascontiguousarray(part).view(np.uint8) for part in (head, factors)]
    return [row.tobytes() for row in np.concatenate([*parts, np.packbits(bits, axis=1)], axis=1)]


class Estimates:
    """Two independent estimates of each coded vector, and the squared size of their errors.

    All codes must have the same number of bits.
    """

    def __init__(self, codes: list[bytes]) -> None:
        rows = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
        factors = rows[:, 4:12].copy().view(np.float32)
        dimensions = int(rows[0, :4].copy().view(np.uint32)[0]) // 4
        bits = np.unpackbits(rows[:, 12:], axis=1)[:, :4 * dimensions]
        self.vectors = _turned_back(bits.astype(np.float32) * 2 - 1) / factors.T[:, :, None]
        # the error stands at a right angle to the vector, whose length is 1
        self.errors = np.maximum((self.vectors ** 2).sum(axis=2) - 1, 0).max(axis=0)
        self.free = max(dimensions - 1, 1)

    def may_reach(self, a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Whether the inner product of rows ``a`` and ``b`` can be ``cosine`` or more."""
        one, other = self.vectors
        found = ((one[a] * other[b]).sum(axis=1) + (other[a] * one[b]).sum(axis=1)) / 2
        spread = (self.errors[a] + self.errors[b]) * (1 - cosine ** 2) + self.errors[a] * self.errors[b]
        return found + DEVIATIONS * np.sqrt(spread / self.free) >= cosine


def tables_for(count: int, least: float) -> tuple[int, int]:
    """Bits of a bucket and number of tables for ``count`` vectors."""
    bits = max(8, math.ceil(math.log2(max(count, 1))) - 2)
    equal = (1 - math.acos(least) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED_PAIRS) / math.log(1 - equal))


def unit_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, vectors of length 1) for each number of dimensions in a column."""
    lists = column.to_numpy(zero_copy_only=False)
    sizes = np.array([len(v) for v in lists])
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        vectors = np.stack([lists[i] for i in places]).astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
        yield places, vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _code_rows(bucket: list | np.ndarray, vec_id: np.ndarray, code: list, wide: np.ndarray, tied_to: np.ndarray | None) -> pa.RecordBatch:
    tied = pa.nulls(len(vec_id), pa.int64()) if tied_to is None else pa.array(tied_to)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int64()), pa.array(vec_id), pa.array(code, pa.binary()), pa.array(wide, pa.bool_()), tied],
        names=[f.split()[0] for f in CODES.split(", ")])


def _coder(bits: int, tables: int, least: float) -> Callable:
    """One row per vector and table; close members of a crowded bucket leave only their tie to one of them."""
    close = math.cos(math.acos(least) / 2)
    powers = 1 << np.arange(bits)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            for places, vectors in unit_vectors(batch.column("vector")) if batch.num_rows else ():
                signs, factors = encode(vectors)
                codes, own = np.array(packed(signs, factors), object), ids[places]
                chosen = np.random.default_rng(5).integers(0, signs.shape[1], (tables, bits))
                ties = []
                for table in range(tables):
                    values = signs[:, chosen[table]] @ powers
                    order = np.lexsort((own, values))
                    starts = np.flatnonzero(np.diff(values[order], prepend=-1))
                    stays, wide = np.ones(len(own), bool), np.zeros(len(own), bool)
                    for start, stop in zip(starts, np.append(starts[1:], len(order))):
                        rest = order[start:stop] if stop - start >= CROWDED else order[:0]
                        while len(rest) >= CROWDED:
                            first, rest = rest[0], rest[1:]
                            near = vectors[rest] @ vectors[first] >= close
                            wide[first] = near.any()
                            stays[rest[near]] = False
                            ties.append(np.stack([np.full(near.sum(), own[first]), own[rest[near]]], axis=1))
                            rest = rest[~near]
                    bucket = (vectors.shape[1] * tables + table << bits) + values[stays]
                    yield _code_rows(bucket, own[stays], codes[stays].tolist(), wide[stays], None)
                if ties:
                    pairs = np.unique(np.concatenate(ties), axis=0)
                    yield _code_rows(pairs[:, 1], pairs[:, 0], [None] * len(pairs), np.zeros(len(pairs), bool), pairs[:, 1])
    return code


def connected_pairs(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that connect rows 0 to ``count`` - 1 as all near pairs do; ``near(row, rows)`` tells which are near.

    Whatever is near the current row is reached and leaves the search, so close groups are never paired up in full.
    """
    rest, queue, pairs = np.arange(count), [], []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        row = queue.pop()
        close = near(row, rest)
        found = rest[close].tolist()
        pairs += [(row, other) for other in found]
        queue += found
        rest = rest[~close]
    return pairs


def _bucket_ties(buckets: np.ndarray, ids: np.ndarray, codes: list[bytes], wide: np.ndarray, least: float) -> np.ndarray:
    """Pairs of ids that may be near, for rows sorted by bucket. Those of a crowded bucket connect what all would."""
    angle = math.acos(least)
    reach = np.where(wide, angle / 2, 0)  # how far from here the vectors tied to a row may lie
    starts = np.flatnonzero(np.diff(buckets, prepend=buckets[0] - 1))
    sizes = np.diff(np.append(starts, len(buckets)))
    group = np.repeat(np.arange(len(starts)), sizes)
    found = [np.empty((0, 2), np.int64)]
    widths = np.frombuffer(b"".join(code[:4] for code in codes), np.uint32)
    for width in np.unique(widths):  # vectors of other dimensions are in other buckets
        mine = np.flatnonzero((widths == width) & (sizes[group] > 1))
        if not len(mine):
            continue
        estimates = Estimates([codes[i] for i in mine])

        def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return estimates.may_reach(a, b, np.cos(angle + reach[mine[a]] + reach[mine[b]]))

        small = sizes[group[mine]] <= CROWDED
        for ahead in range(1, CROWDED):
            a = np.flatnonzero((group[mine][ahead:] == group[mine][:-ahead]) & small[ahead:])
            if not len(a):
                break
            a = a[near(a, a + ahead)]
            found.append(np.stack([mine[a], mine[a + ahead]], axis=1))
        for number in np.unique(group[mine][~small]):
            rows = np.flatnonzero(group[mine] == number)
            pairs = connected_pairs(len(rows), lambda row, rest: near(np.full(len(rest), rows[row]), rows[rest]))
            found.append(mine[rows[np.array(pairs, np.int64).reshape(-1, 2)]])
    return ids[np.concatenate(found)]


def _tie_finder(least: float) -> Callable:
    """Distinct ties of sorted rows; a bucket's rows are taken together."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def ties(table: pa.Table) -> pa.RecordBatch:
            old = table.filter(pc.is_valid(table["tied_to"]))
            new = table.filter(pc.is_null(table["tied_to"]))
            pairs = np.stack([old["vec_id"].to_numpy(), old["tied_to"].to_numpy()], axis=1)
            if len(new):
                more = _bucket_ties(new["bucket"].to_numpy(), new["vec_id"].to_numpy(), new["code"].to_pylist(),
                                    new["wide"].to_numpy(), least)
                pairs = np.concatenate([pairs, more])
            pairs = np.unique(np.sort(pairs.astype(np.int64), axis=1), axis=0)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            if sum(b.num_rows for b in held) >= ROWS_AT_ONCE and batch.column("bucket")[0] != held[-1].column("bucket")[-1]:
                yield ties(pa.Table.from_batches(held))
                held = []
            held.append(batch)
        if held:
            yield ties(pa.Table.from_batches(held))
    return find


def _cosines(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Cosine of two columns of vectors, row by row."""
    for a, b in pairs:
        out = np.zeros(len(a))
        for (places, one), (_, other) in zip(unit_vectors(a), unit_vectors(b)) if len(a) else ():
            out[places] = (one * other).sum(axis=1)
        yield pa.array(out)


def _block_linker(least: float) -> Callable:
    """Links between the ``asking`` vectors of a block and the others: counts, and pairs that connect them all."""
    def link(rows: pa.Table) -> pa.Table:
        asking = rows["asking"].to_numpy()
        ids, inner = rows["vec_id"].to_numpy(), rows["inner"].to_numpy()
        (_, vectors), = unit_vectors(rows["vector"].combine_chunks())
        one, other = np.flatnonzero(asking), np.flatnonzero(~asking)
        linked = (vectors[one] @ vectors[other].T >= least) & (ids[one][:, None] != ids[other])
        counts = np.concatenate([linked.sum(axis=1), linked.sum(axis=0) * inner[other]])

        def near(row: int, rest: np.ndarray) -> np.ndarray:
            out = np.zeros(len(rest), bool)
            if row < len(one):
                far = rest >= len(one)
                out[far] = linked[row, rest[far] - len(one)]
            else:
                far = rest < len(one)
                out[far] = linked[rest[far], row - len(one)]
            return out

        both = ids[np.concatenate([one, other])]
        pairs = both[np.array(connected_pairs(len(both), near), np.int64).reshape(-1, 2)]
        some = counts > 0
        return pa.table({"vec_id": np.concatenate([both[some], pairs[:, 0]]),
                         "n": np.concatenate([counts[some], np.zeros(len(pairs), np.int64)]),
                         "linked_to": pa.array(np.concatenate([np.zeros(some.sum(), np.int64), pairs[:, 1]]),
                                               mask=np.arange(some.sum() + len(pairs)) < some.sum())})
    return link


def exact_links(members: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Links inside clusters ``members(vec_id, vector, cluster)``: (vec_id, n) and connecting pairs (a, b).

    ``cluster`` is the id of its first vector. Two members within half the greatest angle of
    that vector are linked for sure; all other pairs are compared.
    """
    first = members.where("vec_id = cluster").select("cluster", F.col("vector").alias("first"))
    cosine = F.arrow_udf(_cosines, "double").asNondeterministic()
    half = math.cos(math.acos(least) / 2 - MARGIN)
    placed = stored(members.join(first, "cluster").select("vec_id", "vector", "cluster", cosine("vector", "first").alias("cosine"))
                    .select("vec_id", "vector", "cluster", (F.col("cosine") >= half).alias("inner")), "members")
    sizes = placed.groupBy("cluster").agg(F.count_if("inner").alias("n_inner"), F.count_if(~F.col("inner")).alias("n_outer"))
    blocks = lambda count: F.ceil(count / BLOCK_VECTORS).cast("int")
    sizes = stored(sizes.withColumns({"blocks": blocks(F.col("n_inner") + F.col("n_outer")), "outer_blocks": blocks(F.col("n_outer"))}),
                   "clusters")

    open_clusters = placed.join(sizes.where("n_outer > 0").select("cluster", "blocks", "outer_blocks"), "cluster")
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    asking = open_clusters.where(~F.col("inner")).withColumn("i", own("outer_blocks")).withColumn("j", every("blocks"))
    asked = open_clusters.withColumn("j", own("blocks")).withColumn("i", every("outer_blocks"))
    pairs = stored(asking.withColumn("asking", F.lit(True)).unionByName(asked.withColumn("asking", F.lit(False)))
                   .select("cluster", "i", "j", "vec_id", "vector", "inner", "asking").groupBy("cluster", "i", "j")
                   .applyInArrow(_block_linker(least), "vec_id long, n long, linked_to long"), "links")
    sure = placed.where("inner").join(sizes, "cluster")
    counts = (pairs.where("linked_to is null").select("vec_id", "n")
              .unionByName(sure.select("vec_id", (F.col("n_inner") - 1).alias("n"))).groupBy("vec_id").agg(F.sum("n").alias("n")))
    links = (pairs.where("linked_to is not null").select(F.col("vec_id").alias("a"), F.col("linked_to").alias("b"))
             .unionByName(sure.where("vec_id != cluster").select(F.col("vec_id").alias("a"), F.col("cluster").alias("b"))))
    return counts, links


def near_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = LEAST_COSINE) -> DataFrame:
    """One row per row of ``table``: how many other vectors are linked to it, and the component it belongs to.

    Vectors are linked if their cosine is ``least`` or more; ``component_id`` is the least id that links
    lead to. Vectors that are null, empty, zero or hold null or non-finite components link with nothing,
    nor do those without an id or of different lengths. Rows with one id count as one vector, the least.
    """
    rows = table.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    usable = rows.where(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usable = stored(usable.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    bits, tables = tables_for(usable.count(), least)
    ties = (usable.mapInArrow(_coder(bits, tables, least), CODES).repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_tie_finder(least), "a long, b long"))
    clusters = component_labels(ties).select(F.col("id").alias("vec_id"), F.col("component").alias("cluster"))
    counts, links = exact_links(usable.join(clusters, "vec_id"), least)
    components = component_labels(links).withColumnRenamed("id", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
