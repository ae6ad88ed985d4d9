"""Phrases whose words stand together far more often than they would by chance.

Counting every run of words by a shuffle would move the corpus several times over, so
runs are first narrowed down and only then counted:

* a run can be frequent only if its words are, and then only if its neighbouring pairs
  are. Frequent words and pairs are kept as bitmaps of a fixed size. Different words may
  share a bit, which lets more runs through but never loses one;
* from each place of a text, only the longest run that passes is kept. Every frequent
  phrase that starts there begins this run, so nothing else of the corpus is needed;
* equal runs are summed and cut into tries of a bounded number of runs, each laid out as
  a double array. A task moves its runs through a trie at once, one symbol a step, and
  counts the states they pass. Sums over all tries are the exact frequencies.

The corpus is read three times, however many phrases are frequent.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored
from .words import WordHashes, window_hashes

MIN_COUNT = 30
MAX_WORDS = 4
INSIDE_PERCENT = 80
FIRST_PHRASES = 2_000
TRIE_PHRASES = 120_000  # runs in one trie
BLOCK_WORDS = 1_000_000
COUNTED_WORDS = 300_000
BITMAP_BITS = 27
PAIR_BITS = 40  # of a pair's hash
PART_BITS = 12  # the first of them, which deal pairs to tasks
HELD_PAIRS = 4_000_000
PAIR_TASKS = 4  # runs that begin with the same two words go to at most so many tasks
NO_LANGUAGE = "und"

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
BREAK = b"\xff"  # never a byte of UTF-8 text
_TO_BREAK = bytes.maketrans(PIECE_ENDS, BREAK * len(PIECE_ENDS))
SYMBOLS_PER_WORD = 3  # a word's number, one byte a symbol


def words_and_breaks(text: bytes) -> list[bytes]:
    """The words of a text in order, with ``BREAK`` between its pieces; ASCII letters are lower-cased."""
    return text.lower().translate(_TO_BREAK).replace(BREAK, b" \xff ").split()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of many texts at once, by language. Each text ends with a break."""
    held: dict[str, list[bytes]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            words = words_and_breaks(text.as_py() or b"")
            held[lang] += words
            held[lang].append(BREAK)
            size += len(words)
            if size >= BLOCK_WORDS:
                yield from held.items()
                held.clear()
                size = 0
    yield from held.items()


def _language_hash(hashes: WordHashes, lang: str) -> np.uint64:
    return hashes.of([BREAK + lang.encode()])[0]


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, counts = WordHashes(), defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, seen in counts.items():
            del seen[BREAK]
            bits = _bit(hashes.of(list(seen)) ^ _language_hash(hashes, lang))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(list(seen), pa.binary()).cast(pa.string()),
                 pa.array(list(seen.values()), pa.int64()), pa.array(bits)], names=["lang", "phrase", "n", "bit"])
        counts.clear()

    for lang, words in _blocks(batches):
        counts[lang].update(words)
        if sum(map(len, counts.values())) > COUNTED_WORDS:
            yield from rows()
    yield from rows()


class Hashed:
    """Hashes of the words of a block. A place is marked if a frequent word stands there."""

    def __init__(self, hashes: WordHashes, lang: str, words: list[bytes], frequent: np.ndarray) -> None:
        self.lang = _language_hash(hashes, lang)
        self.words = hashes.of(words)
        self.marked = held(frequent, _bit(self.words ^ self.lang)) & (self.words != hashes.of([BREAK])[0])

    def runs(self, size: int) -> np.ndarray:
        return window_hashes(self.words, size) ^ self.lang


def held(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, in order, with the sum of its counts."""
    order = np.argsort(pairs, kind="stable")
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(pairs)), bool), pairs[1:] != pairs[:-1]]))
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


def _pair_counter(frequent: np.ndarray, min_count: int) -> Callable:
    """Counts of hashed pairs of frequent words, as packed arrays for each part of the hash space.

    A pair takes four bytes within its part. Counts stop at ``min_count``, beyond which a pair is
    frequent whatever else is found.
    """
    count_type = np.min_scalar_type(min_count)

    def packed(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        parts = pairs >> np.uint64(PAIR_BITS - PART_BITS)
        ends = np.append(np.flatnonzero(parts[1:] != parts[:-1]) + 1, len(parts))
        starts = np.append(0, ends[:-1])
        inner = (pairs & np.uint64((1 << PAIR_BITS - PART_BITS) - 1)).astype(np.uint32)
        counts = np.minimum(counts, min_count).astype(count_type)
        return pa.RecordBatch.from_arrays(
            [pa.array(parts[starts].astype(np.int32)), pa.array([inner[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()),
             pa.array([counts[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary())], names=["part", "pairs", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, pairs, counts = WordHashes(), np.empty(0, np.uint64), np.empty(0, np.int64)
        for lang, words in _blocks(batches):
            block = Hashed(hashes, lang, words, frequent)
            found, n = np.unique(block.runs(2)[block.marked[:-1] & block.marked[1:]] >> np.uint64(64 - PAIR_BITS), return_counts=True)
            pairs, counts = _summed(np.concatenate([pairs, found]), np.concatenate([counts, n]))
            if len(pairs) >= HELD_PAIRS:
                yield packed(pairs, counts)
                pairs, counts = pairs[:0], counts[:0]
        if len(pairs):
            yield packed(pairs, counts)
    return count


def _frequent_pairs(min_count: int) -> Callable:
    """The bits of the frequent pairs in one part of the hash space."""
    count_type = np.min_scalar_type(min_count)

    def find(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        for batch in batches:
            rows = zip(batch.column("pairs").to_pylist(), batch.column("counts").to_pylist())
            found, n = zip(*((np.frombuffer(p, np.uint32), np.frombuffer(c, count_type)) for p, c in rows))
            pairs, counts = _summed(np.concatenate([pairs, *found]), np.concatenate([counts, *n]))
        inner = pairs[counts >= min_count].astype(np.int64) >> PAIR_BITS - BITMAP_BITS
        bits = np.unique(inner | key[0].as_py() << BITMAP_BITS - PART_BITS)
        yield pa.RecordBatch.from_arrays([pa.array(bits, pa.int64())], names=["bit"])
    return find


def _run_finder(frequent: np.ndarray, pairs: np.ndarray, max_words: int) -> Callable:
    """The longest run from each place on all of whose neighbouring pairs are frequent, with counts in a block."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for lang, words in _blocks(batches):
            block = Hashed(hashes, lang, words, frequent)
            pair = block.marked[:-1] & block.marked[1:]
            pair[pair] = held(pairs, _bit(block.runs(2)[pair]))
            passing = pair
            for size in range(2, max_words + 1):
                ends = passing.copy()
                if size < max_words:
                    passing = passing[:-1] & pair[size - 1:]
                    ends[:-1] &= ~passing
                places = np.flatnonzero(ends)
                _, first, counts = np.unique(block.runs(size)[places], return_index=True, return_counts=True)
                phrases = [b" ".join(words[i:i + size]) for i in places[first].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array(counts.astype(np.int64))], names=["lang", "phrase", "n"])
    return find


@dataclass(frozen=True)
class Trie:
    """A double array: state ``s`` goes on with symbol ``c`` to ``base[s] + c`` if ``check`` there is ``s``."""

    numbers: dict[bytes, int]
    base: np.ndarray
    check: np.ndarray
    ends: np.ndarray  # the state each phrase ends in


def _symbols(numbers: np.ndarray) -> np.ndarray:
    """Bytes of word numbers in the order a trie reads them."""
    return np.stack([numbers >> 8 * i & 0xFF for i in reversed(range(SYMBOLS_PER_WORD))], axis=-1)


def build_trie(phrases: list[tuple[str, str]], max_words: int = MAX_WORDS) -> Trie:
    """A trie of (language, phrase) rows, where the language counts as a first word."""
    runs = [[BREAK + lang.encode(), *phrase.encode().split(b" ")] for lang, phrase in phrases]
    numbers = {word: i for i, word in enumerate(sorted({word for run in runs for word in run}))}
    table = np.full((len(runs), max_words + 1), -1, np.int64)
    sizes = np.fromiter(map(len, runs), np.int64, len(runs))
    table[np.arange(max_words + 1) < sizes[:, None]] = [numbers[word] for run in runs for word in run]
    symbols = np.where(table[:, :, None] < 0, -1, _symbols(table)).reshape(len(runs), -1)

    node, total = np.zeros(len(runs), np.int64), 1
    parents, edges = [], []
    for column in symbols.T:
        live = column >= 0
        children, place = np.unique(node[live] << 8 | column[live], return_inverse=True)
        parents.append(children >> 8)
        edges.append(children & 0xFF)
        node[live] = total + place
        total += len(children)
    base, check, state = _lay_out(np.concatenate(parents), np.concatenate(edges), total)
    return Trie(numbers, base, check, state[node])


def _lay_out(parents: np.ndarray, symbols: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place the children of every node so that no two share a slot: (base, check, slot of each node).

    Nodes with many children go first. Each round draws a place for all nodes that wait;
    those that would collide draw again, and the last ones get fresh room at the end.
    """
    draw = np.random.default_rng(1)
    starts = np.flatnonzero(np.diff(parents, prepend=-1))
    counts = np.diff(np.append(starts, len(parents)))
    size = 2 * total
    taken = np.zeros(size + 256, bool)
    taken[0] = True
    bases = np.zeros(len(starts), np.int64)
    for least in (64, 16, 4, 1):
        waiting = np.flatnonzero((counts >= least) & (bases == 0))
        for attempt in range(30):
            if not len(waiting):
                break
            if attempt < 29:
                tried = draw.integers(1, size, len(waiting))
            else:
                tried = len(taken) + 256 * np.arange(len(waiting))
                taken = np.append(taken, np.zeros(256 * len(waiting), bool))
            owner = np.repeat(np.arange(len(waiting)), counts[waiting])
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts[waiting]) - counts[waiting], counts[waiting])
            slots = tried[owner] + symbols[starts[waiting][owner] + inside]
            clash = taken[slots]
            again = np.ones(len(slots), bool)
            again[np.unique(slots, return_index=True)[1]] = False
            placed = np.ones(len(waiting), bool)
            placed[owner[clash | again]] = False
            taken[slots[placed[owner]]] = True
            bases[waiting[placed]] = tried[placed]
            waiting = waiting[~placed]
    state = np.zeros(total, np.int64)
    state[1:] = np.repeat(bases, counts) + symbols  # children are numbered in the order of their parents
    base, check = np.zeros(len(taken), np.int32), np.full(len(taken), -1, np.int32)
    base[state[parents[starts]]] = bases
    check[state[1:]] = state[parents]
    return base, check, state


def _step(trie: Trie, state: np.ndarray, places: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move the states at ``places`` on by the symbols of one word each; lost ones are left out."""
    for i in range(SYMBOLS_PER_WORD):
        after = trie.base[state] + symbols[places, i]
        alive = trie.check[after] == state
        state, places = after[alive], places[alive]
    return state, places


def count_states(trie: Trie, lang: str, words: list[bytes], max_words: int = MAX_WORDS,
                 times: np.ndarray | None = None) -> np.ndarray:
    """How often each state is reached at the end of a word, over all places of ``words``.

    ``times`` says how often each place counts, if not once.
    """
    found = np.zeros(len(trie.base), np.int64)
    start = trie.numbers.get(BREAK + lang.encode())
    if start is None:
        return found
    root, _ = _step(trie, np.zeros(1, np.int32), np.zeros(1, np.int64), _symbols(np.array([start])).astype(np.int32))
    numbers = np.fromiter((trie.numbers.get(word, -1) for word in words), np.int64, len(words))
    numbers = np.append(numbers, np.full(max_words, -1))
    symbols = _symbols(numbers).astype(np.int32)
    times = np.ones(len(words), np.int64) if times is None else times
    places = np.flatnonzero(times * (numbers[:len(words)] >= 0))
    state = np.full(len(places), root[0], np.int32)
    for depth in range(max_words):
        known = numbers[places + depth] >= 0
        state, places = _step(trie, state[known], places[known] + depth, symbols)
        places = places - depth
        found += np.bincount(state, times[places], len(found)).astype(np.int64)
    return found


def _beginnings(runs: set[str]) -> set[str]:
    """The runs and all that they begin with, down to two words."""
    found = set(runs)
    while runs:
        runs = {run.rsplit(" ", 1)[0] for run in runs if run.count(" ") > 1} - found
        found |= runs
    return found


def _phrases_of(runs: dict[str, dict[str, int]], min_count: int, max_words: int) -> Iterator[pa.RecordBatch]:
    """How often each phrase begins the ``runs`` of a language, which are given with their counts.

    All runs with the same start are here, so phrases of that size or more are left out if they are rare.
    """
    phrases = [(lang, phrase) for lang, own in runs.items() for phrase in _beginnings(set(own))]
    trie = build_trie(phrases, max_words)
    found = np.zeros(len(trie.base), np.int64)
    for lang, own in runs.items():
        words = " \n ".join(own).encode().replace(b"\n", BREAK).split(b" ") + [BREAK]
        sizes = np.fromiter((run.count(" ") + 2 for run in own), np.int64, len(own))
        times = np.zeros(len(words), np.int64)
        times[np.cumsum(sizes) - sizes] = list(own.values())
        found += count_states(trie, lang, words, max_words, times)
    counts, partial = found[trie.ends].tolist(), start_words(max_words) - 1
    rows = [(*phrase, n) for phrase, n in zip(phrases, counts) if n >= min_count or phrase[1].count(" ") < partial]
    langs, texts, counts = zip(*rows) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array(counts, pa.int64())],
                                     names=["lang", "phrase", "n"])


def start_words(max_words: int) -> int:
    """All runs that share this many first words are counted together."""
    return max(2, max_words - 1)


def _phrase_counter(min_count: int, max_words: int) -> Callable:
    """Counts for runs that come in the order of their languages and starts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, dict[str, int]] = defaultdict(dict)
        last, size = None, 0
        for batch in batches:
            for lang, start, run, n in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= TRIE_PHRASES and (lang, start) != last:
                    yield from _phrases_of(runs, min_count, max_words)
                    runs.clear()
                    size = 0
                runs[lang][run] = n
                last = lang, start
                size += 1
        if runs:
            yield from _phrases_of(runs, min_count, max_words)
    return count


def _bitmap(rows: DataFrame, bit: Column) -> np.ndarray:
    """The set of ``bit`` values below 2 ** ``BITMAP_BITS``, 16 MB whatever the number of rows."""
    at = bit + 1
    parts = (rows.groupBy(F.bitmap_bucket_number(at).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect())
    out = np.zeros((1 << BITMAP_BITS >> 15, 4096), np.uint8)
    for row in parts:
        out[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Word counts and frequent phrases of ``texts(lang, text)``, both as (lang, phrase, n).

    The first table holds every word; the second the phrases of 2 to ``max_words`` words
    that occur ``min_count`` times or more.
    """
    words = stored(texts.mapInArrow(_count_words, "lang string, phrase string, n long, bit long")
                   .groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.first("bit").alias("bit")), "words")
    frequent = _bitmap(words.where(F.col("n") >= min_count), F.col("bit"))
    pairs = (texts.mapInArrow(_pair_counter(frequent, min_count), "part int, pairs binary, counts binary")
             .groupBy("part").applyInArrow(_frequent_pairs(min_count), "bit long"))
    pair_bits = _bitmap(pairs, F.col("bit"))
    # a rare run of full length only counts for what it begins with, so its last word is dropped
    start = F.substring_index("phrase", " ", start_words(max_words))
    # every task counts the beginnings of its own runs, so those of one pair of words stay in few tasks
    task = F.xxhash64(F.substring_index("phrase", " ", 2), F.pmod(F.xxhash64(start), F.lit(PAIR_TASKS)))
    whole = ["lang", "task", "start", "phrase"]
    runs = (texts.mapInArrow(_run_finder(frequent, pair_bits, max_words), "lang string, phrase string, n long")
            .repartition("lang", task).withColumns({"task": task, "start": start})
            .groupBy(*whole).agg(F.sum("n").alias("n"))
            .withColumn("phrase", F.when(F.col("n") < min_count, F.col("start")).otherwise(F.col("phrase")))
            .groupBy(*whole).agg(F.sum("n").alias("n"))
            .repartition("lang", "task").sortWithinPartitions("lang", "start")  # dealt so already: nothing moves again
            .select("lang", "start", "phrase", "n"))
    phrases = (runs.mapInArrow(_phrase_counter(min_count, max_words), "lang string, phrase string, n long")
               .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
    return words.select("lang", "phrase", "n"), stored(phrases, "phrases")


def collocations(texts: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 inside_percent: int = INSIDE_PERCENT, first: int = FIRST_PHRASES) -> DataFrame:
    """The ``first`` phrases of each language of ``texts(lang, text)`` by how firmly their words hold together.

    A phrase of frequency ``a`` is cut into two parts of frequencies ``l`` and ``r``, and scored
    ``2000000 * a / (l + r)``, rounded down, at the cut that scores least. Phrases are left out if a
    longer one holds them in ``inside_percent`` of their places. ``n`` counts all words of the
    language. Null text is empty and a null language is ``und``; an empty table gives no rows.
    """
    texts = texts.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    words, phrases = phrase_counts(texts, min_count, max_words)
    split = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(split, start, size), " ")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(split) - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.size(split) - F.col("k"))})
    parts = words.where(F.col("n") >= min_count).unionByName(phrases)
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("2000000 * cast(a as decimal(24, 0)) div cast(l + r as decimal(24, 0))"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
              .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(split) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(split) - size + 1), lambda start: part(start, size))))
    longest = (phrases.where(F.size(split) > 2).select("lang", F.explode(inner).alias("phrase"), "n")
               .groupBy("lang", "phrase").agg(F.max("n").cast("decimal(24, 0)").alias("longer")))
    own = scored.join(longest, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a").cast("decimal(24, 0)")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return (own.withColumn("rank", place).where(F.col("rank") <= first).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of each language of the corpus."""
    return collocations(read_table(spark, data_dir, "documents").select("lang", "text"))
