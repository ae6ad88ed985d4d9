import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from streetlens.llm import bound_packing, column_suffix_dedup, host_quality, language_id, minmax_dedup, phrase_tries

from .texts import SCHEMA, documents, prose

CLASHING = ["text_", "row", "key", "digest", "host", "band", "anchor", "class", "n_words", "copies", "cuts", "score", "kept",
            "lang_pred", "component", "signature"]


def test_pipeline_keeps_clean_texts_once(spark, tmp_path):
    # made-up documents: clean ones, a copy, a passage of two documents, a stutter and one without letters
    passage = prose(50, 70)
    texts = [prose(i, 60) for i in range(30)] + [prose(3, 60), prose(40, 90) + passage, prose(41, 90) + passage,
                                                "stop " * 200, "1 2 3 " * 20, None, ""]
    rows = [(i, text, "en", f"host{i % 3}") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(30), 31, 32}
    by_id = {r.doc_id: r.length for r in packed}
    whole = {r.doc_id: r.length for r in bound_packing.pack_documents(spark.createDataFrame(
        rows[:33], "doc_id long, text string, lang string, source string")).collect()}
    assert all(by_id[i] == whole[i] for i in range(30)) and all(by_id[i] < whole[i] for i in (31, 32))


@pytest.mark.parametrize("stage", [host_quality.keep_good_documents, language_id.keep_known_languages,
                                   minmax_dedup.keep_one_of_each, column_suffix_dedup.without_repeats])
def test_stages_accept_empty_tables_and_clashing_columns(spark, stage):
    docs = spark.createDataFrame(documents()[:8], SCHEMA).drop("n_words").withColumns({c: F.lit(c) for c in CLASHING})
    left = stage(docs)
    assert left.columns == docs.columns
    assert all(r[c] == c for r in left.collect() for c in CLASHING)
    assert stage(docs.limit(0)).count() == 0
    assert phrase_tries.collocations(docs).count() == 0


def test_quality_counts_of_lines_and_symbols(spark):
    # made-up documents
    texts = ["a b\na b\n\n a b\n# $ x|y <&>\n", "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10", " ".join(["u v w x y"] * 2 + list("abcdefghijklmnopqrst")),
             None, "one two\rthree"]
    rows = host_quality.judge_documents(host_quality.measure_documents(
        spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"),
        doc_id=F.col("doc_id"), host=F.lit(None).cast("string"))).orderBy("doc_id").collect()
    assert [r.n_dup_lines for r in rows] == [1, 0, 0, 0, 0]
    assert [r.n_symbols for r in rows] == [6, 0, 0, 0, 0]
    assert [r.n_repeat_words for r in rows] == [0, 0, 10, 0, 0]
    assert [r.base_failed for r in rows] == [False, False, True, True, True]
    assert [r.kept for r in rows] == list(np.logical_not([r.base_failed for r in rows]))
