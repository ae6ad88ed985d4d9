import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from streetlens.llm import (bound_packing, chat_format, host_quality, language_id, license_index, packed_ids, piece_ids,
                            projected_neighbours, token_ids)
from streetlens.llm.byte_gru import ByteGRU, spans_of

from .texts import SCHEMA, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA)


def test_packing_places_every_token_once(docs):
    tokenizer = Tokenizer.from_str(token_ids.tokenizer_model())
    rows = bound_packing.pack_documents(docs, capacity=512).collect()
    for doc_id, text, *_ in documents():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in pieces] == [
            (at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes())) for at in range(0, len(ids), 512)]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= bound_packing.fewest_bins(np.array([r.length for r in rows]), 512) + 1


def test_bound_is_met_by_known_packings():
    assert bound_packing.fewest_bins(np.array([6, 6, 6]), 10) == 3
    assert bound_packing.fewest_bins(np.array([5, 5, 5, 5]), 10) == 2
    assert bound_packing.fewest_bins(np.array([4] * 6), 10) == 3


def test_exchanged_pieces_save_sequences(spark):
    lengths = np.random.default_rng(1).integers(1, 100, 3000)
    pieces = spark.createDataFrame(list(enumerate(lengths.tolist())), "doc_id long, length long")
    packed = bound_packing.pack_pieces(pieces, 100, per_partition=200)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.count("*"), F.max("n"), F.sum("n")).first()
    assert used[1] <= 100 and used[2] == lengths.sum()
    alone = sum(bound_packing.best_fit_decreasing(part, 100)[0].max() + 1 for part in lengths.reshape(-1, 200))
    assert bound_packing.fewest_bins(lengths, 100) <= used[0] < alone


def test_packed_rows_give_all_ids_back(docs):
    rows = sorted(packed_ids.packed_rows(docs, capacity=256).collect(), key=lambda r: r.row_id)
    ids, positions = packed_ids.read_matrix(rows, 256)
    found = {}
    for row, values, places in zip(rows, ids, positions):
        for doc_id, piece, a, b in zip(row.doc_ids, row.pieces, row.cu_seqlens, row.cu_seqlens[1:]):
            found[doc_id, piece] = values[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    tokenizer = Tokenizer.from_str(token_ids.tokenizer_model())
    for doc_id, text, *_ in documents():
        whole = [i for key in sorted(k for k in found if k[0] == doc_id) for i in found[key]]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [packed_ids.END_ID]


def test_pieces_equal_the_library(docs):
    model = piece_ids.piece_model()
    library = SentencePieceProcessor(model_proto=model)
    encoded = piece_ids.encode_pieces(docs, model, doc_id=F.col("doc_id"))
    decoded = {r.doc_id: r for r in piece_ids.decode_pieces(encoded, model).collect()}
    for doc_id, text, *_ in documents():
        assert decoded[doc_id].ids == library.encode(text or "")
        assert decoded[doc_id].decoded == (text or "") and decoded[doc_id].lossless


def test_quality_counts(docs):
    rows = {r.doc_id: r for r in host_quality.measure_documents(docs, doc_id=F.col("doc_id")).collect()}
    for doc_id, text, *_ in documents():
        words = (text or "").encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 999 else None
        assert rows[doc_id].n_words == len(words)
        assert rows[doc_id].word_chars == sum(len(w.decode()) for w in words)
        assert repeated is None or rows[doc_id].n_repeat_words == len(repeated)
    assert host_quality.keep_good_documents(docs).columns == docs.columns


def test_a_failing_host_is_rejected(spark):
    rows = [(f"h{i % 20}", i % 20 == 7 or i % 50 == 0) for i in range(4000)] + [("tiny", True)]
    verdicts = {r.host: r for r in host_quality.host_verdicts(
        spark.createDataFrame(rows, "host string, base_failed boolean")).collect()}
    assert [h for h, r in verdicts.items() if r.host_rejected and h != "tiny"] == ["h7"]
    assert verdicts["tiny"].host_rate < 1


def test_gradient_of_the_network():
    network = ByteGRU(3)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}
    data, lengths, _ = spans_of([b"abc", b"hello", b"zq"])
    labels = np.array([0, 1, 2])
    _, grads = network.gradients(data, lengths, labels)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        weight[at] += 1e-3
        above = network.gradients(data, lengths, labels)[0]
        weight[at] -= 2e-3
        below = network.gradients(data, lengths, labels)[0]
        weight[at] += 1e-3
        assert grads[name][at] == pytest.approx((above - below) / 2e-3, rel=0.01)


def test_languages_of_unseen_documents(spark):
    # made-up languages with syllables of their own
    draw = np.random.default_rng(4)
    parts = {"xa": ["ka", "ri", "mo"], "xb": ["schu", "ent", "ber"]}
    rows = [(i, " ".join("".join(draw.choice(parts[lang], 2)) for _ in range(30)), lang)
            for i, lang in enumerate(["xa", "xb"] * 60)] + [(900, None, "xa"), (901, "12 34", "xb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_languages(docs.where("doc_id % 3 > 0"))
    found = {r.doc_id: r for r in language_id.predict_languages(docs, model, doc_id=F.col("doc_id")).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows[:120])
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert language_id.train_languages(docs.limit(0)) is None


def test_without_labels_every_text_with_a_letter_stays(spark):
    docs = spark.createDataFrame([(1, "one", None), (2, "12 é", None), (3, "12", None), (4, None, "en")],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in language_id.keep_known_languages(docs).collect()} == {1, 2}


def test_neighbours_of_clustered_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(20, 24))[draw.integers(0, 20, 2000)] + 0.3 * draw.normal(size=(2000, 24))
    vectors[500:540] = vectors[500]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24)]
    usable = projected_neighbours.usable_vectors(spark.createDataFrame(rows, "vec_id long, v array<double>"), "vec_id", "v")
    queries = usable.where("vec_id % 50 = 0").select(F.col("vec_id").alias("query_id"), "vector")
    found = projected_neighbours.nearest_vectors(usable, queries).collect()
    hits = 0
    for i in range(0, 2000, 50):
        distances = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        distances[i] = np.inf
        hits += len(set(np.lexsort((np.arange(2000), distances))[:10].tolist()) & {r.vec_id for r in found if r.query_id == i})
    assert len(found) == 400 and hits >= 0.9 * 400
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 500] == list(range(501, 511))


def test_license_places_and_labels(docs, spark):
    more = spark.createDataFrame([(90, "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this "
                                   "software and documentation files"), (91, "the cc by cc by line")], "doc_id long, text string")
    rows = {r.doc_id: r for r in license_index.license_labels(
        docs.select("doc_id", "text").unionByName(more), doc_id=F.col("doc_id")).collect()}
    assert (rows[16].base_labels, rows[16].first_word, rows[17].base_labels, rows[17].last_word) == ("apache", 3, "mit", 3)
    assert (rows[90].base_labels, rows[90].labels) == ("", "mit") and 0.6 <= rows[90].score < 1
    assert (rows[91].n_base, rows[91].first_word, rows[91].last_word) == (2, 1, 3)
    assert (rows[5].n_words, rows[5].labels, rows[5].first_word) == (0, "", None)


def test_every_notice_of_a_file_is_found(spark):
    notices = {n.label: n.text for n in license_index.NOTICES if "conditions" in n.text or "hereby granted free" in n.text}
    both = notices["bsd"] + ". " + notices["mit"]
    # the words of one notice are common in the other, made-up documents, so that those of the other are the rarest
    common = " ".join(reversed(notices["mit"].split()))
    docs = spark.createDataFrame([(0, both), *((i, common) for i in range(1, 30))], "doc_id long, text string")
    rows = {r.doc_id: r.labels for r in license_index.license_labels(docs, doc_id=F.col("doc_id")).collect()}
    assert rows == {0: "bsd,mit"} | dict.fromkeys(range(1, 30), "")


def test_layouts_become_turns_and_come_back(spark):
    # made-up chats, one of them full of control strings
    odd = "<|turn|></s>[INST] a<\\|b <\\\\| [/INST]"
    records = spark.createDataFrame([
        (1, '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"ho"}],"id":3}'),
        (2, '{"conversations":[{"from":"human","value":"hi"},{"from":"gpt","value":null}]}'),
        (3, '{"instruction":"do","input":"this","output":"done"}'), (4, '{"foo":1}'), (5, None)], "conv_id long, record string")
    table = spark.createDataFrame([(9, 2, "assistant", odd), (9, 1, "user", odd), (9, 3, None, None)],
                                  "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(chat_format.record_turns(records).unionByName(
        chat_format.table_turns(table, turn="turn")))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert turns == {1: [("user", "hi"), ("assistant", "ho")], 2: [("user", "hi"), ("assistant", "")],
                     3: [("user", "do\n\nthis"), ("assistant", "done")], 9: [("user", odd), ("assistant", odd), ("", "")]}
    with pytest.raises(ValueError):
        chat_format.table_turns(table.drop("role"))


def test_records_with_fields_of_several_layouts(spark):
    # made-up chats
    records = spark.createDataFrame([
        (1, '{"prompt":"hi","messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"ho"}]}'),
        (2, '{"instruction":"do","output":"done","text":"do done"}'), (3, '{"foo":1}'), (4, None), (5, "[")],
        "conv_id long, record string")
    turns = {(r.conv_id, r.role, r.text) for r in chat_format.record_turns(records).collect()}
    assert turns == {(1, "user", "hi"), (1, "assistant", "ho"), (2, "user", "do"), (2, "assistant", "done")}
    assert {r.conv_id: r.reason for r in chat_format.unread_records(records).collect()} == {
        3: "no mapping for the fields foo", 4: "no JSON object with fields", 5: "no JSON object with fields"}
    table = spark.createDataFrame([(1, "hi", [("human", "hi")])],
                                  "conv_id long, prompt string, conversations array<struct<`from`:string,value:string>>")
    assert [(r.role, r.text) for r in chat_format.table_turns(table).collect()] == [("user", "hi")]
