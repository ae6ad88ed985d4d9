import re
import uuid
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from streetlens.llm import phrase_tries

# made-up texts; some words hold control characters, others stand together nearly always
WORDS = ["New", "york", "city", "is", "a", "é", "b\x00", "of", "the", "x y"]


def made_up_texts() -> list[tuple]:
    draw = np.random.default_rng(2)
    rows = []
    for i in range(400):
        text = "".join(WORDS[k] + str(draw.choice([" ", " ", "  ", "\t", ", ", "\r\n"])) for k in draw.integers(0, 10, 25))
        rows.append((i, text + "new york city", [None, "und", "en"][i % 3], f"n{i}"))
    return rows + [(900, None, "en", "n"), (901, "", None, "n"), (902, " .;\t", "fr", None), (903, "go go go " * 5000, "en", "n")]


def phrases_by_hand(rows, least: int = 30, first: int = 2000) -> list[tuple]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        often = {p: a for p, a in seen.items() if a >= least and len(p) > 1}
        inside = {q[i:i + size] for q, a in often.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
                  if 100 * a >= 80 * often[q[i:i + size]]}
        rows = []
        for phrase in often.keys() - inside:
            a = often[phrase]
            score, k = min((2_000_000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, b" ".join(phrase), seen[phrase[:k]], seen[phrase[k:]]))
        words = sum(a for p, a in seen.items() if len(p) == 1)
        found += [(lang, i + 1, p.decode(), -a, l, r, words, -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:first])]
    return sorted(found)


def test_phrases_equal_counts_by_hand(spark, monkeypatch):
    monkeypatch.setattr(phrase_tries, "TRIE_PHRASES", 40)  # several tries
    monkeypatch.setattr(phrase_tries, "BLOCK_WORDS", 500)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    found = phrase_tries.collocations(docs, first=50)
    assert sorted(map(tuple, found.collect())) == phrases_by_hand(rows, first=50)
    assert phrase_tries.collocations(docs.limit(0)).count() == 0


def test_texts_are_read_three_times_however_many_tries(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(phrase_tries, "TRIE_PHRASES", 40)

    def noted(batches):
        (tmp_path / uuid.uuid4().hex).touch()
        yield from batches

    docs = spark.createDataFrame(made_up_texts(), "doc_id long, text string, lang string, phrase string").coalesce(1)
    found = phrase_tries.collocations(docs.select("lang", "text").mapInArrow(noted, "lang string, text string"))
    assert found.count() > 40
    assert len(list(tmp_path.iterdir())) == 3


def test_double_array_holds_exactly_its_phrases():
    draw = np.random.default_rng(3)
    phrases = sorted({("en", " ".join(f"w{k}" for k in draw.integers(0, 600, draw.integers(2, 5)))) for _ in range(5000)})
    trie = phrase_tries.build_trie(phrases)
    words = [word for _, phrase in phrases for word in [*phrase.encode().split(), phrase_tries.BREAK]]
    expected = Counter()
    for _, phrase in phrases:
        own = phrase.split()
        expected.update(" ".join(own[i:j]) for i in range(len(own)) for j in range(i + 2, len(own) + 1))
    found = phrase_tries.count_states(trie, "en", words)[trie.ends]
    assert found.tolist() == [expected[phrase] for _, phrase in phrases]
    assert not phrase_tries.count_states(trie, "fr", words).any()


def test_beginnings_of_runs_are_counted_in_few_tasks(spark, monkeypatch, tmp_path):
    counter = phrase_tries._phrase_counter

    def noted(*args):
        def count(batches):
            for batch in counter(*args)(batches):
                (tmp_path / uuid.uuid4().hex).write_text("\n".join(batch.column("phrase").to_pylist()))
                yield batch
        return count

    monkeypatch.setattr(phrase_tries, "_phrase_counter", noted)
    monkeypatch.setattr(phrase_tries, "stored", lambda df, label: df.localCheckpoint())
    text = ". ".join(f"new york w{i}" for i in range(200)) + ". "
    texts = spark.createDataFrame([("en", text * 2)], "lang string, text string").select("lang", F.encode("text", "utf-8").alias("text"))
    merged = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _, phrases = phrase_tries.phrase_counts(texts, min_count=2)
        found = {row["phrase"]: row["n"] for row in phrases.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    assert found == {"new york": 400} | {f"new york w{i}": 2 for i in range(200)} | {f"york w{i}": 2 for i in range(200)}
    counted = Counter(phrase for file in tmp_path.iterdir() for phrase in file.read_text().split("\n"))
    assert 1 <= counted["new york"] <= phrase_tries.PAIR_TASKS
