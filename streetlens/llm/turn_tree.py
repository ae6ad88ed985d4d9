"""The tree of shared beginnings of conversations, and what storing each beginning once would save.

Conversations are sorted by their turns and dealt to tasks in ranges. A task numbers the
turns of its range and puts the distinct conversations into a ternary search tree, the
middle one first, which keeps the tree balanced. One walk from the last node to the
first sums up members, leaves and savings.

A beginning that other ranges hold too must also begin the first or the last
conversation of the range. Only such nodes, a few for each range, are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

ROOT = b""
NODES = ("shared boolean, shard int, key binary, above array<binary>, parent_key binary, conv_id long, depth long, "
         "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, n_bytes long, ends binary")
NODE_TYPES = [pa.bool_(), pa.int32(), pa.binary(), pa.list_(pa.binary()), pa.binary(), *[pa.int64()] * 8, pa.binary()]
ROWS_AT_ONCE = 10_000


class TernaryTree:
    """Turn numbers in a ternary search tree; every node but the first is one turn after its parent."""

    def __init__(self) -> None:
        self.symbol, self.low, self.high, self.next = [-1], [-1], [-1], [-1]
        self.parent, self.depth, self.n_bytes = [-1], [0], [0]
        self.members, self.least, self.ends = [0], [None], [b""]

    def _child(self, node: int, symbol: int, n_bytes: int) -> int:
        links, owner, at = self.next, node, self.next[node]
        while at >= 0:
            if symbol == self.symbol[at]:
                return at
            links = self.low if symbol < self.symbol[at] else self.high
            owner, at = at, links[at]
        links[owner] = len(self.symbol)
        for values, value in ((self.symbol, symbol), (self.low, -1), (self.high, -1), (self.next, -1), (self.parent, node),
                              (self.depth, self.depth[node] + 1), (self.n_bytes, n_bytes), (self.members, 0),
                              (self.least, None), (self.ends, b"")):
            values.append(value)
        return len(self.symbol) - 1

    def _join(self, node: int, count: int, least: int) -> None:
        self.members[node] += count
        self.least[node] = least if self.least[node] is None else min(least, self.least[node])

    def insert(self, turns: list[int], sizes: list[int], ids: list[int]) -> None:
        """Add conversations ``ids`` (in ascending order) that all have these turns."""
        node = 0
        self._join(node, len(ids), ids[0])
        for symbol, n_bytes in zip(turns, sizes):
            node = self._child(node, symbol, n_bytes)
            self._join(node, len(ids), ids[0])
        self.ends[node] = ",".join(map(str, ids)).encode()

    def path(self, turns: list[int]) -> list[int]:
        """The nodes of a conversation that is in the tree, from the first node on."""
        nodes = [0]
        for symbol in turns:
            nodes.append(self._child(nodes[-1], symbol, 0))
        return nodes

    def sums(self, shared: dict[int, bytes]) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and savings below each node, without what ``shared`` nodes add themselves."""
        children, leaves, saved = ([0] * len(self.symbol) for _ in range(3))
        for node in range(len(self.symbol) - 1, -1, -1):  # a node comes after its parent
            if node not in shared:
                leaves[node] += self.next[node] < 0
                saved[node] += (self.members[node] - 1) * self.n_bytes[node]
                children[self.parent[node]] += 1
            if node:
                leaves[self.parent[node]] += leaves[node]
                saved[self.parent[node]] += saved[node]
        return children, leaves, saved


def middle_first(count: int) -> Iterator[int]:
    """0 to ``count`` - 1, the middle of each part before its halves."""
    parts = [(0, count)]
    for low, high in parts:
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(low, middle), (middle + 1, high)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in ("turns", "sizes", "conv_id")))


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of sorted conversations; those that other ranges may hold are marked as shared."""
    runs = []
    for (turns, sizes), same in groupby(_rows(batches), key=lambda row: row[:2]):
        runs.append((turns, sizes, [conv_id for *_, conv_id in same]))
    if not runs:
        return
    numbers = {turn: i for i, turn in enumerate(sorted({turn for turns, *_ in runs for turn in turns}))}
    tree = TernaryTree()
    for i in middle_first(len(runs)):
        turns, sizes, ids = runs[i]
        tree.insert([numbers[turn] for turn in turns], sizes, ids)

    shared, above = {0: ROOT}, {0: [ROOT]}
    for turns, *_ in (runs[0], runs[-1]):
        nodes = tree.path([numbers[turn] for turn in turns])
        for parent, node, turn in zip(nodes, nodes[1:], turns):
            shared[node] = hashlib.blake2b(shared[parent] + turn, digest_size=16).digest()
            above[node] = [*above[parent], shared[node]]
    shard = TaskContext.get().partitionId()
    children, leaves, saved = tree.sums(shared)
    for at in range(0, len(tree.symbol), ROWS_AT_ONCE):
        rows = []
        for node in range(at, min(at + ROWS_AT_ONCE, len(tree.symbol))):
            parent, own = tree.parent[node], node in shared
            known = parent >= 0 and parent not in shared
            rows.append((own, shard, shared.get(node), above.get(node), shared.get(parent), tree.least[node], tree.depth[node],
                         tree.least[parent] if known else None, tree.members[node], children[node], leaves[node],
                         saved[node], tree.n_bytes[node],
                         tree.ends[node] if own else hashlib.sha256(tree.ends[node]).digest()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), NODE_TYPES)],
                                         names=[f.split()[0] for f in NODES.split(", ")])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over its parts, which come in order and are never held together."""
    parts = (row for batch in batches for row in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()))
    for key, same in groupby(parts, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for i, (_, part) in enumerate(same):
            digest.update(b"," + part if i else part)
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.digest()], pa.binary())],
                                         names=["key", "ends"])


def ordered_conversations(table: DataFrame) -> DataFrame:
    """(conv_id, turns) from ``table(conv_id, turn, role, text)``, one row per conversation.

    Turns are ordered by ``turn``, null first, and equal numbers by role and text. Null role or text is empty.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (table.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of ``conversations(conv_id, turns)``, ``turns`` an array of (role, text).

    The beginning without turns is the root, which all conversations share, also those that have no turn.
    ``conv_id`` is the least member, ``saved_tokens`` the bytes of text that storing each node of the
    subtree once would save, and ``ends_sha256`` a digest of the ids that end at the node. Turns are
    compared by a 128-bit digest. No conversations give no rows.
    """
    role, text = lambda t: F.coalesce(t["role"], F.lit("")), lambda t: F.coalesce(t["text"], F.lit(""))
    coded = conversations.select("conv_id", F.transform("turns", lambda t: F.unhex(F.md5(F.concat(
        F.octet_length(role(t)).cast("string"), F.lit(" "), role(t), text(t))))).alias("turns"),
        F.transform("turns", lambda t: F.octet_length(text(t))).alias("sizes"))
    nodes = stored(coded.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                   .mapInArrow(_shard_nodes, NODES), "nodes")

    parts = nodes.where("shared")
    ends = (parts.where("octet_length(ends) > 0").select("key", "shard", "ends")
            .repartition("key").sortWithinPartitions("key", "shard").mapInArrow(_hash_ends, "key binary, ends binary"))
    merged = parts.groupBy("key").agg(
        F.first("above").alias("above"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"), F.first("n_bytes").alias("n_bytes"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
    below = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    merged = stored(merged.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
                    .join(ends, "key", "left"), "merged")
    whole = merged.select(F.explode("above").alias("key"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                          ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("own"))
    whole = whole.groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("own").alias("own"))
    firsts = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("first_id"))
    shared = (merged.join(whole, "key").join(firsts, "parent_key", "left")
              .withColumns({"parent_conv_id": F.col("first_id"), "n_leaves": F.col("n_leaves") + F.col("leaf"),
                            "saved": F.col("saved") + F.col("own"),
                            "ends": F.coalesce("ends", F.unhex(F.sha2(F.lit("").cast("binary"), 256)))}))
    # joined by range as well, so that the many children of a common node stay apart
    parents = parts.select("shard", F.col("key").alias("parent_key")).join(firsts, "parent_key")
    own = (nodes.where("not shared").join(parents, ["shard", "parent_key"], "left")
           .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "first_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
               F.lower(F.hex("ends")).alias("ends_sha256")]
    return own.select(*columns).unionByName(shared.select(*columns))
