"""Licence notices in files, through a positional index of rare words.

Notices are often reflowed, commented or cut short, so a search for their full text
misses them. The index lists, for the rarest words of each notice's key phrase, their
places in the notice; rarity is judged by how few documents of the corpus hold a word.
Each such word of a file proposes where a notice would begin, and only beginnings that
all of the notice's listed words propose are kept. There, the key phrase must stand in
full, and the share of the notice's words that stand near their places is the score. No
notice depends on what else a file holds. All of it runs as column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .license_notices import NOTICES, Notice

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that name a licence wherever they stand, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIN_SCORE = 0.6
LISTED_WORDS = 3    # of each phrase, its rarest
SHIFT = 3           # words that a name or a cut may move the rest of a notice by


def text_words(text: Column) -> Column:
    """Words of a text; lower-casing changes no letter of a notice's words but A to Z."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def document_counts(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How many rows of ``words(words)`` hold each word of ``vocabulary``, which bounds what reaches the driver."""
    held = words.select(F.explode(F.array_intersect(texts(vocabulary), "words")).alias("word"))
    return {r["word"]: r["n"] for r in held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}


def rare_word_index(words: DataFrame, phrases: list[str]) -> dict[str, dict[str, int]]:
    """For each phrase, its ``LISTED_WORDS`` rarest words and where each stands in it first."""
    held_by = document_counts(words, sorted({w for phrase in phrases for w in phrase.split()}))
    index = {}
    for phrase in phrases:
        listed = phrase.split()
        rarest = sorted(set(listed), key=lambda w: (held_by.get(w, 0), w))[:LISTED_WORDS]
        index[phrase] = {w: listed.index(w) for w in rarest}
    return index


def proposed_begins(word: str, ahead: int) -> Column:
    """Where a phrase would begin that has ``word`` after its first ``ahead`` words."""
    return F.transform(F.filter("hits", lambda hit: hit["word"] == word), lambda hit: hit["place"] - ahead)


def places_of(phrase: str, listed: dict[str, int]) -> Column:
    """Where ``phrase`` stands in ``words``, or null if ``held`` lacks one of its ``listed`` words.

    A place counts if all listed words propose it, and then all words must stand there.
    """
    begins = reduce(F.array_intersect, [proposed_begins(word, ahead) for word, ahead in listed.items()])
    whole = phrase.split()
    standing = F.filter(begins, lambda i: (i >= 0) & (
        F.slice("words", F.greatest(i, F.lit(0)) + 1, len(whole)) == texts(whole)))
    return F.when(F.size(F.array_intersect("held", texts(list(listed)))) == len(listed), standing)


def notice_score(notice: Notice, places: Column) -> Column:
    """The greatest share of a notice's words that stand near their places, over all places of its key phrase."""
    listed = notice.text.split()
    ahead = len(notice.text[:f" {notice.text} ".index(f" {notice.key} ")].split())

    def near(place: Column, word: Column, i: Column) -> Column:
        at = place - ahead + i
        first = F.greatest(at - SHIFT, F.lit(0))
        return F.array_contains(F.slice("words", first + 1, F.greatest(at + SHIFT + 1 - first, F.lit(0))), word)

    shares = F.transform(places, lambda place: F.size(F.filter(
        texts(listed), lambda word, i: near(place, word, i))) / F.lit(len(listed)))
    return F.coalesce(F.array_max(shares), F.lit(0.0))


def license_labels(docs: DataFrame, text: str = "text", **keys: Column) -> DataFrame:
    """One row per document: the columns ``keys``, its licence phrases and labels.

    Null text has no words. ``base_labels`` are those of ``PHRASES``; ``labels`` also
    hold the notices found through the index. ``score`` is 1 with a phrase, else the
    best notice's share of words, else 0.
    """
    words = docs.select(*[c.alias(k) for k, c in keys.items()], text_words(F.col(text)).alias("words"))
    index = rare_word_index(words, sorted({*PHRASES, *(n.key for n in NOTICES)}))
    vocabulary = sorted({w for listed in index.values() for w in listed})

    found = words.withColumn("held", F.array_intersect(texts(vocabulary), "words"))
    hits = F.filter(F.transform("words", lambda w, i: F.when(
        w.isin(vocabulary), F.struct(w.alias("word"), i.alias("place")))), lambda h: h.isNotNull())
    found = found.withColumn("hits", F.when(F.size("held") > 1, hits))
    found = found.withColumns({f"_{label}": places_of(phrase, index[phrase]) for phrase, label in PHRASES.items()})
    scores = [F.struct(F.lit(n.label).alias("label"), notice_score(n, places_of(n.key, index[n.key])).alias("score"))
              for n in NOTICES]
    found = found.withColumn("notices", F.when(F.size("held") > 1, F.filter(
        F.array(*scores), lambda s: s["score"] >= MIN_SCORE)).otherwise(F.array().cast("array<struct<label:string,score:double>>")))

    places = F.flatten(F.array(*[F.coalesce(F.col(f"_{label}"), F.array().cast("array<int>"))
                                 for label in PHRASES.values()]))
    base = F.filter(F.array(*[F.when(F.size(f"_{label}") > 0, label) for label in sorted(PHRASES.values())]),
                    lambda x: x.isNotNull())
    found = found.withColumns({"places": places, "base": base})
    labels = F.array_sort(F.array_union("base", F.transform("notices", lambda n: n["label"])))
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0))
    return found.select(
        *keys, F.size("words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(best).alias("score"))


def license_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document of the corpus."""
    return license_labels(read_table(spark, data_dir, "documents"), doc_id=F.col("doc_id"))
