"""Quality rules judged per document and per host.

Each document is measured by a few word and line counts and fails on its own if
it is very short or repeats itself. Failures are then summed per host. A host
with few documents says little by itself, so its failure rate is shrunk towards
the rate of all hosts with a beta prior that is estimated from the hosts
themselves. Hosts whose shrunk rate stays above a limit are rejected as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import stored
from .words import WordHashes, window_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
MAX_HOST_FAILURE_RATE = 0.5
TEXTS_AT_ONCE = 1000

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(hashes: np.ndarray, size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    windows = window_hashes(hashes, size)
    if not len(windows):
        return 0
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    depth = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(depth)))


def measure_text(text: bytes, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """The five counts of ``COUNTS`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words),
            len(text.translate(None, WHITE_SPACE + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(hashes.of(words)))


def _measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hashes = WordHashes()
    for whole in texts:
        for at in range(0, max(len(whole), 1), TEXTS_AT_ONCE):
            rows = [measure_text(text or b"", hashes) for text in whole.slice(at, TEXTS_AT_ONCE).to_pylist()]
            columns = list(zip(*rows)) or [()] * len(COUNTS)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))


def measure_documents(docs: DataFrame, text: str = "text", **keys: Column) -> DataFrame:
    """One row per document: the columns ``keys`` and the counts of its text.

    A document without text has no words, so all its counts are zero. Only the text
    itself is sent to Python.
    """
    counts = F.arrow_udf(_measure, ", ".join(f"{c} long" for c in COUNTS)).asNondeterministic()
    measured = (docs.select(*[c.alias(name) for name, c in keys.items()], counts(F.col(text).cast("binary")).alias("_counts"))
                .select(*keys, "_counts.*"))
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                               | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def host_verdicts(failures: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``failures(host, base_failed)`` summed to one row per host with its verdict.

    The beta prior's mean is the failure rate of all documents, and its strength
    is the one that explains how far the hosts' own rates scatter around that mean
    beyond chance (method of moments). Documents without a host take no part.
    """
    hosts = (failures.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("base_failed").cast("long")).alias("host_failures")))
    n, x = F.col("host_docs"), F.col("host_failures")
    whole = hosts.agg(F.sum(n).alias("docs"), F.sum(x).alias("failed"), F.count(F.lit(1)).alias("hosts"),
                      F.sum(n * n).alias("squares"), F.sum(x * x / n).alias("spread")).first()
    mean = (whole["failed"] or 0) / whole["docs"] if whole["docs"] else 0.0
    strength = prior_strength(mean, whole["docs"] or 0, whole["hosts"], whole["squares"] or 0, whole["spread"] or 0.0)
    rate = (x + mean * strength) / (n + strength)
    return hosts.withColumn("host_rate", rate).withColumn("host_rejected", F.col("host_rate") > max_rate)


def prior_strength(mean: float, docs: int, hosts: int, squares: float, spread: float) -> float:
    """How many documents the prior counts for.

    ``spread`` is the sum of failures squared over documents per host. Hosts that
    scatter no more than chance would have it give a very strong prior.
    """
    strongest = float(max(docs, 1))
    noise = mean * (1 - mean)
    if hosts < 2 or noise <= 0:
        return strongest
    between = (spread - docs * mean * mean) - (hosts - 1) * noise
    share = between / ((docs - squares / docs) * noise)
    if share <= 1 / (strongest + 1):
        return strongest
    return max(1 / min(share, 1.0) - 1, 0.0) or 1e-6


def judge_documents(measured: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Join each host's verdict back to its documents and decide what is kept.

    Hosts are joined as a table of their own, so Spark broadcasts it only while
    it is measured to be small and splits a busy host's rows otherwise.
    """
    verdicts = host_verdicts(measured.select("host", "base_failed"), max_rate)
    return (measured.join(verdicts.select("host", "host_rate", "host_rejected"), "host", "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))))


def host_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, host failure rate and verdict of every document of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    measured = measure_documents(docs, doc_id=F.col("doc_id"), host=F.col("source"))
    return (judge_documents(stored(measured, "quality"))
            .select("doc_id", *COUNTS, "base_failed", "kept", "host", "host_rate"))


def keep_good_documents(docs: DataFrame, max_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """``docs`` without those that fail by themselves or through their host."""
    measured = measure_documents(docs, row=F.struct(*docs.columns), host=F.col("source"))
    return judge_documents(stored(measured, "quality"), max_rate).where("kept").select("row.*")
