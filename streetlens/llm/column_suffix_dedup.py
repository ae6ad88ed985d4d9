"""Removal of long strings that occur more than once in a corpus.

Every window of ``length`` bytes that also starts anywhere else is found exactly, by
ordering suffixes of many texts at once, one column of symbols per round. Ordering
all suffixes of whole texts would take as many rounds as the longest text has bytes,
each over the entire corpus. Two facts keep it to a fixed number of rounds:

* In each window, the ``anchor`` is the run of ``ANCHOR_BYTES`` bytes with the least
  hash. Equal windows have equal anchors at equal places, so only windows around
  anchors that occur twice need a comparison, and these can be lined up on them.
* Lined up so, equal windows start in the same column. Inserting one symbol of every
  text per round, from right to left, and keeping the order (the column's
  Burrows-Wheeler transform) with the common prefixes of neighbours, shows for each
  column which windows have an equal neighbour.

Texts around a very common anchor are too many for one task. Their windows are split by
the column they start in and by the bytes that all windows of a block of columns share,
so equal windows still meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table
from .tables import stored

REPEAT_BYTES = 400
PASSAGE_BYTES = 300  # what 50 words usually take
ANCHOR_BYTES = 64
COLLECTION_SPANS = 30_000
SPLIT_COLUMNS = (64, 8, 1)  # with 1, all windows that meet are equal and count as one
OUTSIDE = 0xFF  # never a byte of UTF-8 text

_BYTE_HASHES = np.random.default_rng(11).integers(1, 2**62, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)

RUNS = "digest binary, doc_id long, anchor long, first int, last int, at int"
SPANS = "digest binary, anchor long, span_key binary, first int, lead int, span binary"
FOUND = "anchor long, span_key binary, start int, stop int"


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR_BYTES`` bytes from each place on, by repeated doubling."""
    hashes, size = _BYTE_HASHES[data], 1
    while size < ANCHOR_BYTES:
        mixed = hashes[size:] ^ (hashes[size:] >> np.uint64(29))
        hashes = hashes[:-size] * np.uint64((0x9E3779B97F4A7C15 * (2 * size + 1) | 1) % 2**64) + mixed
        size *= 2
    return hashes ^ (hashes >> np.uint64(32))


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, first and last window, and anchor place for each run of windows with one anchor."""
    hashes = gram_hashes(data)
    width = length - ANCHOR_BYTES + 1
    least, place, size = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        a, b = least[:-step], least[step:]
        place = np.where(a <= b, place[:-step], place[step:])
        least = np.minimum(a, b)
        size += step
    first = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
    last = np.append(first[1:], len(place)) - 1
    return least[first].view(np.int64), first.astype(np.int32), last.astype(np.int32), place[first]


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            texts = batch.column("text").to_pylist()
            chosen = [i for i, text in enumerate(texts) if len(text) >= length]
            found = [anchor_runs(np.frombuffer(texts[i], np.uint8), length) for i in chosen]
            if not found:
                continue
            rows = pa.array(np.repeat(chosen, [len(f[0]) for f in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest").take(rows), batch.column("doc_id").take(rows),
                 *(pa.array(np.concatenate(c)) for c in zip(*found))],
                names=["digest", "doc_id", "anchor", "first", "last", "at"])


def _span_key(span: bytes, lead: int) -> bytes:
    return hashlib.blake2b(span, digest_size=16, salt=lead.to_bytes(4, "little")).digest()


def _span_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.binary(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=[f.split()[0] for f in SPANS.split(", ")])


def _cut_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for digest, text, runs in zip(*(batch.column(c).to_pylist() for c in ("digest", "text", "runs"))):
            for run in runs:
                span, lead = text[run["first"]:run["last"] + length], run["at"] - run["first"]
                rows.append((digest, run["anchor"], _span_key(span, lead), run["first"], lead, span))
        if rows:
            yield _span_batch(rows)


def _split_spans(batches: Iterator[pa.RecordBatch], length: int, columns: int) -> Iterator[pa.RecordBatch]:
    """Spans cut at blocks of start columns; a hash of what a block's windows share replaces the anchor's."""
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch, rows = whole.slice(at, 1000), []
            for digest, anchor, first, lead, span in zip(*(
                    batch.column(c).to_pylist() for c in ("digest", "anchor", "first", "lead", "span"))):
                low = length - ANCHOR_BYTES - lead
                high = low + len(span) - length
                for block in range(low // columns, high // columns + 1):
                    left, right = block * columns, (block + 1) * columns - 1
                    ahead = max(left - low, 0)
                    part = span[ahead:min(right, high) - low + length]
                    place = anchor.to_bytes(8, "little", signed=True) + block.to_bytes(8, "little")
                    group = hashlib.blake2b(span[right - low:left - low + length], digest_size=8, salt=place).digest()
                    rows.append((digest, int.from_bytes(group, "little", signed=True), _span_key(part, lead - ahead),
                                 first + ahead, lead - ahead, part))
            if rows:
                yield _span_batch(rows)


def spread_spans(spans: DataFrame, length: int) -> DataFrame:
    """``spans`` with at most ``COLLECTION_SPANS`` distinct ones an anchor; those of more common anchors are split."""
    for columns in SPLIT_COLUMNS:
        common = F.col("count") > COLLECTION_SPANS
        often = spans.groupBy("anchor").count().where(common).select("anchor")
        crowded = cut_lineage(spans.select("anchor", "span_key").join(F.broadcast(often), "anchor", "left_semi").distinct()
                              .groupBy("anchor").count().where(common).select("anchor"))
        if crowded.isEmpty():
            break
        parts = stored(spans.join(F.broadcast(crowded), "anchor", "left_semi").select(*spans.columns)
                       .mapInArrow(partial(_split_spans, length=length, columns=columns), SPANS), "parts")
        spans = spans.join(F.broadcast(crowded), "anchor", "left_anti").select(*spans.columns).unionByName(parts)
    return spans


def repeated_windows(spans: list[bytes], leads: list[int], length: int) -> np.ndarray:
    """For each span and column, whether the window from there on is in another span at the same column.

    ``leads`` are the places of the anchors; column 0 of the result is the window
    that ends with the anchor. Returned as (columns, spans).
    """
    before = length - ANCHOR_BYTES
    table = np.full((before + length, len(spans)), OUTSIDE, np.uint8)
    for i, (span, lead) in enumerate(zip(spans, leads)):
        table[before - lead:before - lead + len(span), i] = np.frombuffer(span, np.uint8)
    low = before - np.array(leads)
    high = low + np.array([len(span) - length for span in spans])
    order = np.arange(len(spans))
    common = np.zeros(len(spans), np.int16)  # with the next suffix in order
    repeated = np.zeros((before + 1, len(spans)), bool)
    for column in range(len(table) - 1, -1, -1):
        symbols = table[column][order]
        moved = np.argsort(symbols, kind="stable")
        bounds = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        updated = np.zeros_like(common)
        for start, stop in zip(bounds[:-1], bounds[1:]):
            if stop - start > 1:
                places = moved[start:stop]
                updated[start:stop - 1] = np.minimum.reduceat(common[:places[-1]], places[:-1]) + 1
        order, common = order[moved], updated
        if column <= before:
            equal = common >= length
            equal[1:] |= equal[:-1].copy()
            repeated[column, order[equal]] = True
            repeated[column] &= (low <= column) & (column <= high)
    return repeated


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each distinct span. Rows come sorted by anchor; an anchor's spans stay together."""
    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "span_key", "lead", "span", "copies"))):
            if len(held) >= COLLECTION_SPANS and row[0] != held[-1][0]:
                yield _found(held, length)
                held = []
            held.append(row)
    if held:
        yield _found(held, length)


def _found(rows: list[tuple], length: int) -> pa.RecordBatch:
    anchors, keys, leads, spans, copies = zip(*rows)
    before = length - ANCHOR_BYTES
    repeated = repeated_windows(spans, leads, length).T
    for i in np.flatnonzero(np.array(copies) > 1):
        repeated[i, before - leads[i]:before - leads[i] + len(spans[i]) - length + 1] = True
    edges = np.diff(np.pad(repeated.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    owner, start = np.nonzero(edges == 1)
    stop = np.nonzero(edges == -1)[1]
    shift = before - np.array(leads)[owner]
    return pa.RecordBatch.from_arrays(
        [pa.array([anchors[i] for i in owner], pa.int64()), pa.array([keys[i] for i in owner], pa.binary()),
         pa.array(start - shift, pa.int32()), pa.array(stop - shift - 1 + length, pa.int32())],
        names=["anchor", "span_key", "start", "stop"])


def _without(text: bytes, cuts: list[dict], whole_characters: bool) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes are gone, and in how many runs."""
    parts, at, gone, runs = [], 0, 0, 0
    for start, stop in sorted((c["start"], c["stop"]) for c in cuts):
        runs += start > at or at == 0
        parts.append(text[at:start])
        gone += max(stop - max(start, at), 0)
        at = max(at, stop)
    parts.append(text[at:])
    if whole_characters and runs:
        parts = [part.decode("utf-8", "ignore").encode() for part in parts]
    return b"".join(parts), gone, runs


def _remover(whole_characters: bool) -> Callable[..., Iterator[pa.Array]]:
    def remove(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for whole in columns:
            for at in range(0, max(len(whole[0]), 1), 1000):
                rows = [_without(text, [{"start": 0, "stop": len(text)}] if (copies or 0) > 1 else cuts or [], whole_characters)
                        for text, copies, cuts in zip(*(c.slice(at, 1000).to_pylist() for c in whole))]
                kept, removed, spans = zip(*rows) if rows else ((), (), ())
                yield pa.StructArray.from_arrays(
                    [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                    names=["kept_bytes", "n_removed", "n_spans"])
    return remove


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES, whole_characters: bool = False,
                   **keys: Column) -> DataFrame:
    """``docs(doc_id, text)`` without the bytes of any string of ``length`` bytes that starts twice.

    One row per document: the columns ``keys``, ``kept_bytes``, ``n_removed`` and
    ``n_spans``. A key named ``row`` must be the whole row. All places of a string go, also the first. Null text is empty. With
    ``whole_characters``, what is left of a character that is cut in half goes too. Equal
    texts have equal results, so tables are joined on a digest of the text.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                        F.unhex(F.md5(text)).alias("digest"))
    runs = stored(texts.mapInArrow(partial(_anchors, length=length), RUNS), "anchors")
    classes = stored(runs.where("first = 0").groupBy("digest")
                     .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")), "texts")
    place = F.struct("digest", "first")
    twice = runs.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("anchor")
    own = F.col("t.digest").eqNullSafe(F.col("r.digest")) & F.col("t.doc_id").eqNullSafe(F.col("r.doc_id"))
    shared = runs.join(twice, "anchor")
    wanted = (shared.alias("r").join(classes.alias("t"), own, "left_semi").groupBy("digest", "doc_id")
              .agg(F.collect_list(F.struct("anchor", "first", "last", "at")).alias("runs")))
    spans = stored(texts.alias("t").join(wanted.alias("r"), own).select("t.digest", "t.text", "r.runs")
                   .mapInArrow(partial(_cut_spans, length=length), SPANS), "spans")
    spans = spread_spans(spans, length)

    distinct = spans.groupBy("anchor", "span_key").agg(F.first("lead").alias("lead"), F.first("span").alias("span"),
                                                       F.count(F.lit(1)).alias("copies"))
    found = (distinct.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(partial(_compare, length=length), FOUND))
    cuts = (spans.select("digest", "anchor", "span_key", "first").join(found, ["anchor", "span_key"])
            .groupBy("digest").agg(F.collect_list(F.struct((F.col("first") + F.col("start")).alias("start"),
                                                           (F.col("first") + F.col("stop")).alias("stop"))).alias("cuts")))
    changes = stored(classes.select("digest", "copies").join(cuts, "digest", "left")
                     .where("copies > 1 or cuts is not null"), "cuts")
    # a whole row brings its text along, which is then not shuffled a second time
    own_text = F.coalesce("row.text", F.lit("")).cast("binary") if "row" in keys else F.col("text")
    held = docs.select(*[c.alias(name) for name, c in keys.items()], *([] if "row" in keys else [text.alias("text")]),
                       F.unhex(F.md5(text)).alias("digest")).join(changes, "digest", "left")
    left = F.arrow_udf(_remover(whole_characters), "kept_bytes binary, n_removed long, n_spans long").asNondeterministic()
    return held.select(*keys, left(own_text, "copies", "cuts").alias("left")).select(*keys, "left.*")


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when strings of 400 bytes that occur twice are gone.

    ``text`` shows it, with a replacement mark for half a character; the digest is that of the exact bytes.
    """
    left = remove_repeats(read_table(spark, data_dir, "documents"), doc_id=F.col("doc_id"))
    return left.select("doc_id", (F.octet_length("kept_bytes") + F.col("n_removed")).alias("n_bytes"), "n_removed",
                       "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("text"))


def without_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``docs`` with repeated strings of ``length`` bytes cut out of their texts.

    A character that is cut in half goes as a whole. Null text stays null, and all other
    columns stay as they are, but for ``n_chars``, which follows the text.
    """
    left = remove_repeats(docs, length, whole_characters=True, row=F.struct(*docs.columns))
    text = F.when(F.col("row.text").isNotNull(), F.col("kept_bytes").cast("string"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])
