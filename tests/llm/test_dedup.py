import hashlib
import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from streetlens.llm import column_suffix_dedup, minmax_dedup
from streetlens.llm.components import component_labels

from .texts import SCHEMA, documents, prose


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def shingles(text, size):
    words = ((text or "").encode().lower()).split()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_all_pairs(docs, size):
    sets = {row[0]: shingles(row[1], size) for row in documents()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
             for r in minmax_dedup.near_duplicates(docs, shingle_words=size).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates_among_many_documents_of_few_words(spark):
    # one word pair in three is in any two documents, so that unrelated ones share many bands
    draw = np.random.default_rng(3)
    pairs = [f"a{i} b{i}" for i in range(200)]
    rows = [[pairs[k] for k in draw.permutation(200)[:100]] for _ in range(3000)]
    copies = [[*row[:94], *(f"c{i} d{k}" for k in range(3))] for i, row in enumerate(rows[-300:])]
    docs = spark.createDataFrame([(i, "\n".join(row)) for i, row in enumerate(rows + copies)], "doc_id long, text string")
    # single words, for which order does not matter
    found = {r.doc_id: r.component_id for r in minmax_dedup.near_duplicates(docs, shingle_words=1).collect()}
    assert found == {i: i if i < 3000 else i - 300 for i in range(3300)}


def test_linked_trees_connect_close_sets():
    draw = np.random.default_rng(0)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.where(draw.random(100) < 0.08, base + np.uint64(1000 + 100 * i), base)) for i in range(60)]
    linked = {(a, b) for a, b in itertools.combinations(range(60), 2)
              if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    pairs = minmax_dedup.linked_trees(sets, 80)
    assert {tuple(sorted(p)) for p in pairs} <= linked

    def parts(links):
        group = list(range(60))
        for a, b in links:
            group = [group[a] if g == group[b] else g for g in group]
        return len(set(group))
    assert parts(pairs) == parts(linked)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20, 60)] + [(5, 3), (3, 5), (7, 7)], "a long, b long")
    assert {(r.id, r.component) for r in component_labels(links).collect()} == \
        {(i, 20) for i in range(20, 61)} | {(3, 3), (5, 3)}


def test_repeated_strings_equal_brute_force(docs):
    check_repeats(docs, {row[0]: (row[1] or "").encode() for row in documents()})


def test_texts_around_a_common_footer_are_spread(spark, monkeypatch):
    spread, seen = column_suffix_dedup.spread_spans, []
    monkeypatch.setattr(column_suffix_dedup, "COLLECTION_SPANS", 5)
    monkeypatch.setattr(column_suffix_dedup, "spread_spans", lambda *given: seen.append(spread(*given)) or seen[-1])
    footers = [prose(900, 200).encode().decode("ascii", "ignore")[:size] for size in (300, 397, 430)]
    texts = {i: prose(i, 90) + footers[i % 3] + prose(1000 + i // 6, 90) for i in range(60)}
    check_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                  {i: text.encode() for i, text in texts.items()})
    assert seen[0].groupBy("anchor").agg(F.countDistinct("span_key").alias("n")).agg(F.max("n")).first()[0] <= 5


def check_repeats(docs, texts):
    windows = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    found = {r.doc_id: r for r in column_suffix_dedup.remove_repeats(docs, doc_id=F.col("doc_id")).collect()}
    for i, text in texts.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 399):
            if windows[text[at:at + 400]] > 1:
                gone[at:at + 400] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert hashlib.sha256(found[i].kept_bytes).digest() == hashlib.sha256(kept).digest(), i
        assert found[i].n_removed == gone.sum()
        assert found[i].n_spans == np.count_nonzero(np.diff(np.pad(gone.astype(int), 1)) == 1)


def test_characters_cut_in_half_go_as_a_whole(spark):
    passage = prose(8, 200)  # the two bytes of the letters behind it differ in the second only
    docs = spark.createDataFrame([(1, "one " + passage + "é end"), (2, "two " + passage + "è end"), (3, None)],
                                 "doc_id long, text string")
    left = {r.doc_id: r.text for r in column_suffix_dedup.without_repeats(docs).collect()}
    assert left == {1: "one end", 2: "two end", 3: None}


def test_repeated_rows_and_missing_ids_keep_one_text_each(spark):
    long, short = prose(20, 200), prose(21, 20)
    rows = [(7, long), (7, long), (8, short), (8, short), (None, prose(22, 200)), (None, prose(23, 20)), (None, long), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = column_suffix_dedup.without_repeats(minmax_dedup.keep_one_of_each(docs)).collect()
    assert Counter(map(tuple, left)) == Counter(set(rows) - {(None, long)})


def test_stages_keep_columns_and_accept_empty_tables(spark, docs):
    for stage in (minmax_dedup.keep_one_of_each, column_suffix_dedup.without_repeats):
        assert stage(docs).columns == docs.columns
        assert stage(docs.limit(0)).count() == 0
