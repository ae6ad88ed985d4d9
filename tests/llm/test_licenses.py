"""Licence labels equal a word-by-word search of every notice at every place."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from streetlens.llm.license_index import MIN_SCORE, PHRASES, SHIFT, license_labels
from streetlens.llm.license_notices import NOTICES


def places(words: list[str], phrase: list[str]) -> list[int]:
    return [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


def searched(text: str | None) -> tuple:
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
    named = [(i, label) for phrase, label in PHRASES.items() for i in places(words, phrase.split())]
    best = {}
    for notice in NOTICES:
        listed, key = notice.text.split(), notice.key.split()
        ahead = places(listed, key)[0]
        for place in places(words, key):
            near = sum(word in words[max(place - ahead + i - SHIFT, 0):max(place - ahead + i + SHIFT + 1, 0)]
                       for i, word in enumerate(listed))
            best[notice.label] = max(best.get(notice.label, 0), near / len(listed))
    found = {label: score for label, score in best.items() if score >= MIN_SCORE}
    base = {label for _, label in named}
    return (len(words), len(named), min(named)[0] if named else None, max(named)[0] if named else None,
            ",".join(sorted(base)), ",".join(sorted(base | set(found))),
            round(1.0 if base else max(found.values(), default=0.0), 9))


def altered(text: str, rng: random.Random) -> str:
    """A made-up copy of a notice: reflowed, commented, some words cut and names put in."""
    words = [w for w in text.split() if rng.random() > 0.04]
    if rng.random() < 0.3:
        words = words[:rng.randint(1, len(words) or 1)]
    if rng.random() < 0.3:
        words.insert(rng.randint(0, len(words)), "Example, Inc.")
    return "".join(w.title() + rng.choice([" ", " ", "\n# ", ", "]) for w in words)


def test_labels_equal_a_search_of_every_place(spark):
    rng = random.Random(5)
    texts = [None, "", "license", "free software foundation", "by cc by sa cc by nc 4", "gnu gnu general public license"]
    texts += ["\n".join(altered(n.text, rng) for n in rng.sample(NOTICES, rng.randint(1, 5))) for _ in range(150)]
    texts += [n.text for n in NOTICES] + [" ".join(n.text for n in NOTICES) * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("words", F.lit("clash"))
    rows = license_labels(docs, doc_id=F.col("doc_id")).collect()
    got = {r.doc_id: (*r[1:-1], round(r.score, 9)) for r in rows}
    assert got == {i: searched(text) for i, text in enumerate(texts)}
    assert license_labels(docs.limit(0), doc_id=F.col("doc_id")).count() == 0


def test_key_phrases_stand_in_their_notices():
    assert all(places(n.text.split(), n.key.split()) for n in NOTICES)
