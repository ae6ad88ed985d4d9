"""The language of whole texts, from a recurrent network that labels every byte.

The network is fitted to a bounded sample of labelled documents. It then gives every
byte of every text a probability for each language, and a document gets the language
with the highest mean over its words that have a letter. The network sees one word at
a time, so equal words are read once per task however often they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_gru import ByteGRU, spans_of

SAMPLE_DOCUMENTS = 400
SAMPLE_WORDS = 8_000
KNOWN_WORDS = 500_000
TEXTS_AT_ONCE = 500
UNDETERMINED = "und"
MIN_SCORE = 0.3


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    network: ByteGRU


def train_languages(labelled: DataFrame) -> LanguageModel | None:
    """Fit the network to ``labelled(doc_id, text, lang)``, or return None without any word.

    At most ``SAMPLE_DOCUMENTS`` documents (their ids are broadcast, never their texts) and ``SAMPLE_WORDS`` distinct words of each
    language are used. Both are picked by hash, so the same rows give the same model.
    """
    def first_by_hash(df: DataFrame, column: str, count: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64(column), column))
        return df.withColumn("_place", place).where(F.col("_place") <= count).drop("_place")

    labelled = labelled.where("text is not null and lang is not null")
    chosen = first_by_hash(labelled.select("doc_id", "lang"), "doc_id", SAMPLE_DOCUMENTS)
    words = (labelled.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
             .select("lang", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word"))
             .where(F.col("word").rlike(r"\p{L}")).groupBy("lang", "word").count())
    rows = first_by_hash(words, "word", SAMPLE_WORDS).orderBy("lang", "word").collect()
    if not rows:
        return None
    languages = sorted({r["lang"] for r in rows})
    labels = np.array([languages.index(r["lang"]) for r in rows])
    counts = np.array([r["count"] for r in rows], float)
    counts /= np.bincount(labels, counts)[labels]
    network = ByteGRU(len(languages))
    network.train([lowered(r["word"].encode()) for r in rows], labels, counts)
    return LanguageModel(languages, network)


def lowered(text: bytes) -> bytes:
    """Only ASCII letters change, so that no text gets longer."""
    return text.lower()


class WordLanguages:
    """Sums over the bytes of each word: probabilities, own labels, and the number of bytes."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.width = model, 2 * len(model.languages) + 1
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.sums = np.zeros((0, self.width), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        sums, classes = np.zeros((len(words), self.width), np.float32), len(self.model.languages)
        lettered = [i for i, w in enumerate(words) if w.isalpha() or any(map(str.isalpha, w.decode()))]
        lettered.sort(key=lambda i: len(words[i]))
        for at in range(0, len(lettered), 1024):
            some = lettered[at:at + 1024]
            data, lengths, owner = spans_of([words[i] for i in some])
            chances = self.model.network.label_bytes(data, lengths)
            inside = (np.arange(len(chances))[:, None] < lengths)[:, :, None]
            own = (chances == chances.max(axis=2, keepdims=True)) & inside
            found = np.concatenate([(chances * inside).sum(axis=0), own.sum(axis=0), lengths[:, None]], axis=1)
            np.add.at(sums, np.array(some)[owner], found)
        self.places.update(zip(words, range(len(self.sums), len(self.sums) + len(words))))
        self.sums = np.concatenate([self.sums, sums])

    def of(self, texts: list[bytes]) -> np.ndarray:
        """One row of sums per text."""
        split = [lowered(text).split() for text in texts]
        distinct = set().union(*split)
        if len(self.places) + len(distinct) > KNOWN_WORDS:
            self._forget()
        if fresh := list(distinct - self.places.keys()):
            self._learn(fresh)
        out, look_up = np.zeros((len(texts), self.width)), self.places.__getitem__
        for i, words in enumerate(split):
            if words:
                counts = np.fromiter(map(look_up, words), np.int64, len(words))
                out[i] = self.sums[counts].sum(axis=0, dtype=np.float64)
        return out


def _judge(sums: np.ndarray, languages: list[str]) -> tuple[str, float, int, int]:
    """Language, score, bytes read and bytes that agree, from one text's row of sums."""
    read, classes = int(sums[-1]), len(languages)
    if not read:
        return UNDETERMINED, 0.0, 0, 0
    best = int(sums[:classes].argmax())
    return languages[best], min(float(sums[best] / read), 1.0), read, int(sums[classes + best])


def predict_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text", **keys: Column) -> DataFrame:
    """One row per document: the columns ``keys``, its language and how sure that is.

    ``score`` is the language's mean probability over the bytes read. Text that is null or has no
    letter is undetermined, with score 0; so is every text if there is no model. Only the text
    itself is sent to Python.
    """
    fields = {"lang_pred": pa.string(), "score": pa.float64(), "n_bytes_read": pa.int64(), "n_bytes_agreeing": pa.int64()}

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordLanguages(model) if model else None
        for whole in texts:
            for at in range(0, max(len(whole), 1), TEXTS_AT_ONCE):
                some = [text or b"" for text in whole.slice(at, TEXTS_AT_ONCE).to_pylist()]
                sums = words.of(some) if words else np.zeros((len(some), 1))
                rows = [_judge(row, model.languages if model else []) for row in sums]
                columns = list(zip(*rows)) or [()] * len(fields)
                yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())],
                                                 names=list(fields))

    # not deterministic: a filter on the result would otherwise run the network a second time
    found = F.arrow_udf(predict, "lang_pred string, score double, n_bytes_read long, n_bytes_agreeing long")
    found = found.asNondeterministic()
    return (docs.select(*[c.alias(k) for k, c in keys.items()], found(F.col(text).cast("binary")).alias("_found"))
            .select(*keys, "_found.*"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of the corpus, learned from four fifths of its labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return predict_languages(docs, model, doc_id=F.col("doc_id"), held_out=held_out(F.col("doc_id")))


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without those whose text has no letter or resembles no learned language.

    If there are no labelled words to learn from, every document with a letter stays.
    """
    model = train_languages(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predict_languages(docs, model, row=F.struct(*docs.columns))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select("row.*")
