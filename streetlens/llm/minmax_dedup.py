"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Under each random permutation both the
least and the greatest shingle are kept, so one pass over the set gives two values
of the signature. Documents that agree on a whole band of values are candidates.
To keep the work in proportion to the corpus, whatever the size of a group of copies:

* documents with equal sets are one class and are compared once;
* in each band, classes with the same value are tied to the least of them only;
* ties between signatures that are far apart are dropped. A band whose members stay in
  several parts is searched in full, since two of them can be close to each other but
  not to the least. What is connected then is a cluster, which holds all links that
  its members can have;
* inside a cluster, links are confirmed on full sets by a search that drops each
  document once it is reached. Large clusters are cut into blocks, and each pair of
  blocks is searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table
from .components import component_labels
from .tables import stored
from .words import WordHashes, window_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BANDS, BAND_VALUES = 32, 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
CLUSTER_ESTIMATE = 0.5
LINK_ESTIMATE = 0.65  # 4.7 standard deviations below the least similarity of a link
BLOCK_MEMBERS = 20_000
BLOCK_SHINGLES = 4_000_000

_rng = np.random.default_rng(20240601)
MULTIPLIERS = _rng.integers(1, 2**31, PERMUTATIONS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_EMPTY = np.empty(0, np.uint64)


def shingle_set(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of a text, ASCII letters lower-cased.

    A text of fewer words has one shingle of them all; a text without words has none.
    """
    words = hashes.of(text.lower().split())
    if not len(words):
        return _EMPTY
    shingles = np.sort(window_hashes(words, min(size, len(words))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row per non-empty set: least and greatest value under each permutation."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), 2 * PERMUTATIONS), np.uint32)
    moved = np.empty_like(shingles)
    for i, multiplier in enumerate(MULTIPLIERS):
        np.multiply(shingles, multiplier, out=moved)
        out[:, 2 * i] = np.minimum.reduceat(moved, starts)
        out[:, 2 * i + 1] = np.maximum.reduceat(moved, starts)
    return out


def _sign(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            sets = [shingle_set(text or b"", size, hashes) for text in batch.column("text").to_pylist()]
            filled = [i for i, s in enumerate(sets) if len(s)]
            classes, signed = [None] * len(sets), [None] * len(sets)
            if filled:
                for i, row in zip(filled, signatures([sets[i] for i in filled])):
                    signed[i] = row.tobytes()
                    classes[i] = xxhash.xxh3_128_digest(sets[i].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(classes, pa.binary()),
                 pa.array(signed, pa.binary())], names=["doc_id", "n_shingles", "class", "signature"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One 64-bit value per band and class."""
    weights = np.random.default_rng(7).integers(1, 2**62, BAND_VALUES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        if not batch.num_rows:
            continue
        signed = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32)
        values = signed.reshape(-1, BANDS, BAND_VALUES).astype(np.uint64) + np.uint64(1)
        keys = ((values ^ (values << np.uint64(27))) * weights).sum(axis=2, dtype=np.uint64)
        keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + np.arange(BANDS, dtype=np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("doc_id").to_numpy(), BANDS)), pa.array(keys.ravel().view(np.int64))],
            names=["doc_id", "band"])


def _agreement(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal values of two signatures, which estimates the sets' similarity."""
    if not len(a):
        return pd.Series([], dtype="float64")
    left, right = (np.frombuffer(b"".join(map(bytes, s)), np.uint32).reshape(len(s), -1) for s in (a, b))
    return pd.Series((left == right).mean(axis=1))


def close_pairs(signed: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of rows that connect exactly what all rows with a share ``least`` of equal bytes connect.

    The same search as in ``linked_trees``, on signatures.
    """
    needed = int(np.ceil(least * signed.shape[1]))
    rest, places = np.ascontiguousarray(signed.T), np.arange(len(signed))
    pairs, queue = [], []
    while len(places):
        if not queue:
            queue, rest, places = [places[0]], rest[:, 1:], places[1:]
        node = queue.pop()
        close = (rest == signed[node][:, None]).sum(axis=0, dtype=np.uint16) >= needed
        if close.any():
            found = places[close].tolist()
            pairs += [(node, other) for other in found]
            queue += found
            rest, places = rest[:, ~close], places[~close]
    return pairs


def _search_band(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    signed = np.frombuffer(b"".join(map(bytes, rows["bytes"])), np.uint8).reshape(len(rows), -1)
    ids = rows["doc_id"].to_numpy()
    pairs = np.array(close_pairs(signed, least), np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def _low_bytes(signed: pd.Series) -> pd.Series:
    """The lowest byte of each value, by which different values rarely agree."""
    return pd.Series([np.frombuffer(s, np.uint32).astype(np.uint8).tobytes() for s in signed], dtype=object)


def linked_trees(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect exactly what all similar pairs connect.

    A breadth-first search: whatever is similar to the current set is reached, leaves
    the search and is visited in turn. A group of close copies is reached in a few
    steps and never paired up in full.
    """
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    flat = flat.astype(np.int32)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    unreached = np.ones(len(sets), bool)
    present = np.zeros(len(values), bool)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    rest, rest_owner, dead = flat, owner, 0
    pairs = []
    for root in range(len(sets)):
        if not unreached[root]:
            continue
        unreached[root] = False
        queue = [root]
        while queue:
            node = queue.pop()
            own = flat[starts[node]:starts[node + 1]]
            present[own] = True
            shared = np.bincount(rest_owner[present[rest]], minlength=len(sets))
            present[own] = False
            similar = unreached & (100 * shared >= percent * (sizes + sizes[node] - shared))
            found = np.flatnonzero(similar)
            if len(found):
                unreached[found] = False
                queue += found.tolist()
                pairs += [(node, other) for other in found.tolist()]
            dead += int(sizes[node])
            if 4 * dead > len(rest):
                alive = unreached[rest_owner]
                rest, rest_owner, dead = rest[alive], rest_owner[alive], 0
    return pairs


def _confirm(rows: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    hashes = WordHashes()
    sets = [shingle_set(bytes(text), size, hashes) for text in rows["text"]]
    ids = rows["doc_id"].to_numpy()
    pairs = np.array(linked_trees(sets, percent), np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document of ``docs(doc_id, text)`` with the component it belongs to.

    Two documents are linked if ``100 * common >= percent * united`` holds for their
    sets of shingles. ``component_id`` is the least ``doc_id`` that links lead to. A
    document without words is linked with nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(partial(_sign, size=shingle_words),
                                     "doc_id long, n_shingles long, class binary, signature binary"), "signatures")
    classes = cut_lineage(signed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id")))
    members = signed.select("doc_id", "n_shingles", "class").join(classes, "class", "left")
    firsts = signed.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    firsts = firsts.select("doc_id", "n_shingles", "signature")

    banded = cut_lineage(firsts.select("doc_id", "signature").mapInArrow(_bands, "doc_id long, band long"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b != last")
    banded = banded.join(shared.select("band", "b"), "band")
    ties = (banded.where("doc_id != b")
            .select(F.col("doc_id").alias("a"), "b").distinct())
    agreement = F.pandas_udf(_agreement, "double")
    near = (ties.join(firsts.select(F.col("doc_id").alias("a"), F.col("signature").alias("sa")), "a")
            .join(firsts.select(F.col("doc_id").alias("b"), F.col("signature").alias("sb")), "b")
            .where(agreement("sa", "sb") >= CLUSTER_ESTIMATE * percent / SIMILAR_PERCENT).select("a", "b"))

    clusters = component_labels(near)
    missed = cut_lineage(_ties_across_parts(banded, firsts, clusters, LINK_ESTIMATE * percent / SIMILAR_PERCENT))
    if not missed.isEmpty():
        clusters = component_labels(missed.unionByName(clusters.toDF("a", "b")))
    clusters = clusters.withColumnRenamed("id", "doc_id")
    links = cut_lineage(_links_in_clusters(texts, firsts, clusters, shingle_words, percent))
    found = component_labels(links).select(F.col("id").alias("first_id"), "component")
    return (members.join(found, "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _ties_across_parts(banded: DataFrame, firsts: DataFrame, clusters: DataFrame, least: float) -> DataFrame:
    """Ties (a, b) between close members of those bands that ``clusters`` leave in several parts.

    Large bands are cut into blocks, and each pair of blocks is searched by a task of its own.
    """
    members = banded.select("band", "doc_id").join(clusters.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    part = F.coalesce("component", "doc_id")
    split = cut_lineage(members.groupBy("band").agg(F.min(part).alias("low"), F.max(part).alias("high"),
                                                    F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("blocks"))
                        .where("low != high").select("band", "blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (banded.select("band", "doc_id").join(split, "band").withColumn("block", block).withColumn("other", other)
             .select("doc_id", F.struct("band", F.least("block", "other").alias("low"),
                                        F.greatest("block", "other").alias("high")).alias("task")))
    low_bytes = F.pandas_udf(_low_bytes, "binary")
    signed = (firsts.join(tasks.select("doc_id").distinct(), "doc_id", "left_semi")
              .select("doc_id", low_bytes("signature").alias("bytes")))
    return tasks.join(signed, "doc_id").groupBy("task").applyInPandas(lambda rows: _search_band(rows, least), "a long, b long")


def _links_in_clusters(texts: DataFrame, firsts: DataFrame, clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect each cluster's documents as all their links do."""
    weighed = cut_lineage(clusters.join(firsts.select("doc_id", "n_shingles"), "doc_id"))
    blocks = weighed.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = (weighed.join(blocks, "component").withColumn("block", block).withColumn("other", other)
             .select("doc_id", F.struct("component", F.least("block", "other").alias("low"),
                                        F.greatest("block", "other").alias("high")).alias("task")))
    return texts.join(tasks, "doc_id").groupBy("task").applyInPandas(
        lambda rows: _confirm(rows, size, percent), "a long, b long")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first row of each group of near duplicates.

    Rows are told apart by a stored key of their own, so ``doc_id`` may be null or repeated.
    The first row is the one with the least ``doc_id``, if any has one.
    """
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")), "rows")
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "key")
    kept = (keyed.select("key", order.alias("order")).join(groups.withColumnRenamed("doc_id", "key"), "key")
            .groupBy("component_id").agg(F.min("order")["key"].alias("key")))
    return keyed.join(kept, "key", "left_semi").select("row.*")
