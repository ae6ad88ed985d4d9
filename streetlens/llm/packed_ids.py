"""Packed matrices of token ids, ready for training.

Each task packs the documents that it reads: it fills a buffer, splits documents
longer than a row without losing a token, and places pieces by best-fit
decreasing. The free room of the open rows is kept in a segment tree, so that the
tightest row that still takes a piece is found in one walk down the tree. Nothing is
shuffled, and a buffer bounds the memory. Only the last few rows of a buffer have gaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .token_ids import encoder_for, tokenizer_model

ROW_TOKENS = 2048
END_ID = 49407
PAD_ID = 0
BUFFER_TOKENS = 8_000_000

ROWS = ("row_id long, input_ids binary, cu_seqlens array<int>, position_resets array<int>, n_tokens int, "
        "doc_ids array<bigint>, pieces array<int>")


class RoomTree:
    """Segment tree over the amounts of free room, counting the open rows with each amount."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def tightest(self, least: int) -> int | None:
        """The smallest amount of free room of at least ``least`` that an open row has."""
        node = self.leaves + least
        if self.counts[node]:
            return least
        while node > 1:
            if node % 2 == 0 and self.counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.counts[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def pack_rows(lengths: list[int], capacity: int) -> list[list[int]]:
    """The pieces of each row, longest pieces placed first."""
    tree, by_room, rows = RoomTree(capacity), [[] for _ in range(capacity + 1)], []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        room = tree.tightest(lengths[i])
        if room is None:
            row, room = len(rows), capacity
            rows.append([])
        else:
            row = by_room[room].pop()
            tree.add(room, -1)
        rows[row].append(i)
        if left := room - lengths[i]:
            by_room[left].append(row)
            tree.add(left, 1)
    return rows


def _matrix(pieces: list[tuple[int, int, bytes]], capacity: int, first: int) -> pa.RecordBatch:
    columns: tuple[list, ...] = ([], [], [], [], [], [], [])
    pad = np.array([PAD_ID], "<u4").tobytes()
    for n, row in enumerate(pack_rows([len(ids) // 4 for _, _, ids in pieces], capacity)):
        own = [pieces[i] for i in row]
        ends = np.cumsum([0] + [len(ids) // 4 for _, _, ids in own]).tolist()
        data = b"".join(ids for _, _, ids in own)
        values = (first + n, data + pad * (capacity - ends[-1]), ends, ends[:-1], ends[-1],
                  [d for d, _, _ in own], [p for _, p, _ in own])
        for column, value in zip(columns, values):
            column.append(value)
    types = (pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int32(), pa.list_(pa.int64()),
             pa.list_(pa.int32()))
    names = [field.split()[0] for field in ROWS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _pack(batches: Iterator[pa.RecordBatch], model: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, end, step = encoder_for(model), np.array([end_id], "<u4").tobytes(), 4 * capacity
    pieces: list[tuple[int, int, bytes]] = []
    held = rows = 0
    for batch in batches:
        texts = (text or b"" for text in batch.column("text").to_pylist())
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(texts)):
            ids += end
            pieces += [(doc_id, i, ids[at:at + step]) for i, at in enumerate(range(0, len(ids), step))]
            held += len(ids) // 4
            if held >= BUFFER_TOKENS:
                yield (packed := _matrix(pieces, capacity, rows))
                rows += packed.num_rows
                pieces, held = [], 0
    if pieces:
        yield _matrix(pieces, capacity, rows)


def packed_rows(docs: DataFrame, tokenizer: str | None = None, capacity: int = ROW_TOKENS,
                end_id: int = END_ID) -> DataFrame:
    """Rows of ``capacity`` token ids that hold every token of ``docs(doc_id, text)``.

    ``input_ids`` are little-endian unsigned 32-bit ids, padded with ``PAD_ID``;
    ``cu_seqlens`` are the cumulative lengths of the row's pieces from 0;
    ``position_resets`` are the places where positions start again at 0; ``doc_ids``
    and ``pieces`` say what lies where. A document without text is an end id alone.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    rows = texts.mapInArrow(partial(_pack, model=tokenizer_model(tokenizer), capacity=capacity, end_id=end_id), ROWS)
    return rows.withColumn("row_id", F.shiftleft(F.spark_partition_id().cast("long"), 33) + F.col("row_id"))


def read_matrix(rows: list, capacity: int = ROW_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Ids and positions of some packed rows as two matrices."""
    ids = np.frombuffer(b"".join(bytes(r["input_ids"]) for r in rows), "<u4").reshape(-1, capacity)
    positions = np.tile(np.arange(capacity), (len(rows), 1))
    for place, row in zip(positions, rows):
        starts = np.array([*row["position_resets"], row["n_tokens"]])
        place -= starts[np.searchsorted(starts, place, "right") - 1]
    return ids, positions


def packed_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus as packed rows of 2,048 token ids."""
    return packed_rows(read_table(spark, data_dir, "documents"))
