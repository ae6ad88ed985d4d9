"""Packing of documents into sequences of a fixed number of tokens, with proof of quality.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are
dealt to partitions, and each partition packs its own by best-fit decreasing. A
lower bound on the number of sequences that any packing needs then tells how good
the result is: where the bound is met, the full sequences are final. Partitions
with a gap, and the emptiest sequence of every other one, exchange their pieces
and are packed again, in fewer partitions each time.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table
from .token_ids import encoder_for, tokenizer_model

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECES_PER_PARTITION = 100_000
MAX_EXCHANGES = 8
FRACTIONS = 20

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(batches: Iterator[pa.RecordBatch], model: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, end = encoder_for(model), np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        rows = []
        texts = (text or b"" for text in batch.column("text").to_pylist())
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(texts)):
            ids += end
            rows += [(doc_id, i, at // 4, min(len(ids) - at, 4 * capacity) // 4, zlib.crc32(ids[at:at + 4 * capacity]))
                     for i, at in enumerate(range(0, len(ids), 4 * capacity))]
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["doc_id", "piece", "start", "length", "ids_crc32"])


def cut_documents(docs: DataFrame, model: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document of ``docs(doc_id, text)``.

    A document is the ids of its whole text and one end id, so a document without
    text is a single token.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(partial(_cut, model=model, capacity=capacity), PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``lengths`` need, from dual feasible functions.

    Each function maps lengths to shares of a bin so that whatever fits one bin
    maps to one bin at most; the sum of shares is then a bound. The first family
    counts lengths above ``capacity - t`` as whole bins and drops those below ``t``;
    the second rounds lengths to multiples of ``1 / k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t]
    between = total[capacity - t] - np.where(t > 0, total[t - 1], 0)
    best = int((whole + -(-between // capacity)).max())
    size = np.arange(capacity + 1)
    for k in range(1, FRACTIONS + 1):
        scaled = (k + 1) * size
        share = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int((counts * share).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length; the longest go first, each into the fullest bin that takes it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free room
    rooms, used = 0, 0  # the set bits of rooms are the free rooms that some bin has
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, b, used = capacity, used, used + 1
        bins[i], offsets[i] = b, capacity - room
        if left := room - length:
            open_bins[left].append(b)
            rooms |= 1 << left
    return bins, offsets


def pack_partition(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one partition's pieces; ``settled`` marks those in sequences that stay.

    An earlier packing of the same pieces stays as it is if it needs fewer sequences.
    """
    lengths = rows["length"].to_numpy()
    bins, offsets = best_fit_decreasing(lengths, capacity)
    if (rows["bin"] >= 0).all():
        before = pd.factorize(rows["bin"])[0]
        if before.max(initial=-1) < bins.max(initial=-1):
            bins, offsets = before, rows["offset"].to_numpy()
    filled = np.bincount(bins, lengths).astype(np.int64)
    settled = filled == capacity
    if len(filled) == fewest_bins(lengths, capacity):
        settled[:] = True
        settled[np.argmin(filled)] = filled.min() == capacity
    return rows.assign(bin=bins, offset=offsets, settled=settled[bins])


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
                per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """``pieces`` with the sequence and the place in it that each one gets.

    Only lengths decide, so rows are dealt evenly whatever their keys are, and
    no partition grows with the corpus. ``pieces`` must give the same rows
    each time it is read.
    """
    columns = pieces.columns
    pool = pieces.withColumns({"bin": F.lit(-1).cast("long"), "offset": F.lit(0).cast("long"),
                               "settled": F.lit(False)})
    schema = pool.schema
    done: list[DataFrame] = []
    size, parts = pool.count(), 0
    for turn in range(MAX_EXCHANGES + 1):
        parts = min(-(-size // per_partition), max(parts - 1, 1) if turn else size) or 1
        # earlier sequences move as a whole, so that their number can be compared
        dealt = F.monotonically_increasing_id() if turn == 0 else F.xxhash64("bin", F.lit(turn))
        grouped = pool.withColumn("part", F.pmod(dealt, F.lit(parts))).groupBy("part")
        packed = cut_lineage(grouped.applyInPandas(_packer(capacity, turn), schema))
        last = parts == 1 or turn == MAX_EXCHANGES
        done.append(packed if last else packed.where("settled"))
        if last:
            break
        pool = packed.where(~F.col("settled"))
        size = pool.count()
    whole = done[0]
    for more in done[1:]:
        whole = whole.unionByName(more)
    return whole.select(*columns, F.col("bin").alias("sequence_id"), "offset")


def _packer(capacity: int, turn: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Bins of all partitions and turns get numbers of their own."""
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        packed = pack_partition(rows.drop(columns="part"), capacity)
        packed["bin"] += (turn << 58) + (int(key[0]) << 30)
        return packed
    return pack


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of every document with its place in a packed sequence."""
    return pack_pieces(cut_lineage(cut_documents(docs, tokenizer_model(tokenizer), capacity)), capacity)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole corpus into sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
