"""Encoding and decoding with a SentencePiece vocabulary by shared-prefix Viterbi.

White space is marked, and no piece reaches over the start of a marked word, so a text is
encoded word by word. The distinct words of a task are sorted, which lines them up as a
depth-first walk through their trie, and the forward table of a common prefix is kept from
one word to the next.

The model merges pairs by rank, so the best path is not the one with the greatest sum of
piece scores but the one that merging would leave. A step from one piece to the next
is allowed exactly if merging their joined text gives the two back; each prefix then
has a single path that scores, and it is the model's own encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..sources.tables import read_table

SPACE = "▁"
MARKED_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
KNOWN_WORDS = 500_000
KNOWN_STEPS = 1_000_000
TEXTS_AT_ONCE = 200


class PieceCodec:
    """Encoder and decoder for a vocabulary of merged pieces with byte fallback."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        for i in range(processor.get_piece_size()):
            piece, raw = processor.id_to_piece(i), b""
            if processor.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)], raw = i, bytes([int(piece[3:5], 16)])
            elif not (processor.is_control(i) or processor.is_unknown(i)):
                self.ids[piece], self.scores[piece] = i, processor.get_score(i)
                raw = piece.replace(SPACE, " ").encode()
            self.bytes_of.append(raw)
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces of this model reach from one word into the next")
        order = {score: n for n, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        self.ranks = {piece: order[score] for piece, score in self.scores.items() if len(piece) > 1}
        self.halves: dict[str, tuple[str, ...]] = {}
        self.steps: dict[tuple[str, str], bool] = {}
        self.starts = {piece[:n] for piece in self.ids for n in range(len(piece) + 1)}
        self.tails: dict[str, tuple[str, tuple[str, ...]]] = {}
        self.coded = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str, parts_left: int = 1) -> tuple[str, ...]:
        """What merging leaves of a short text: the best-scored pair first, the leftmost of equals.

        Merging stops early once only ``parts_left`` parts are left.
        """
        parts = list(text)
        while len(parts) > parts_left:
            ranked = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not ranked:
                break
            at = min(ranked)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts)

    def _halves(self, piece: str) -> tuple[str, ...]:
        """The two parts whose merge makes a piece last."""
        if piece not in self.halves:
            self.halves[piece] = self.merged(piece, 2)
        return self.halves[piece]

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives the two back.

        Merges are undone from the latest to the earliest on the two sides of the border.
        The pieces stay apart unless, at some moment, the parts that meet there would
        have merged before the merge just undone.
        """
        limit = len(self.ranks)
        while True:
            if self.ranks.get(left + right, limit) < limit:
                return False
            of_left, of_right = self.ranks.get(left, -1), self.ranks.get(right, -1)
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                limit, left = of_left, self._halves(left)[1]
            else:
                limit, right = of_right + 1, self._halves(right)[0]

    def _follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may come after ``before``, which is empty at the start of a word."""
        if len(self.steps) >= KNOWN_STEPS:
            self.steps.clear()
        stays = self._stays_apart(before, piece) if before else self.merged(piece) == (piece,)
        self.steps[before, piece] = stays
        return stays

    def _tail(self, text: str) -> tuple[str, tuple[str, ...]]:
        """The longest end of ``text`` that starts a piece, and all pieces ``text`` ends with, longest first.

        That end is all a longer text needs to know of ``text`` to find its own pieces. A
        character without a piece counts as one, spelled in bytes.
        """
        if len(self.tails) >= KNOWN_STEPS:
            self.tails.clear()
        ends = [text[at:] for at in range(len(text))]
        start = next((end for end in ends if end in self.starts), "")
        if text[-1] not in self.coded:
            self.coded[text[-1]] = b"".join(self.byte_ids[b].to_bytes(4, "little") for b in text[-1].encode())
        self.tails[text] = start, tuple(end for end in ends if end in self.ids or len(end) == 1)
        return self.tails[text]

    def _learn(self, words: list[str]) -> None:
        """Encode new words in sorted order.

        ``last[n]`` is the last piece of a prefix of ``n`` characters, and ``tails[n]`` the
        end of that prefix that a longer piece may start with.
        """
        last, tails, previous = [""], [""], ""
        for word in sorted(words):
            shared = len(os.path.commonprefix((previous, word)))
            del last[shared + 1:], tails[shared + 1:]
            tail = tails[-1]
            for end, character in enumerate(word[shared:], shared + 1):
                text = tail + character
                tail, pieces = self.tails.get(text) or self._tail(text)
                tails.append(tail)
                for piece in pieces:
                    before = last[end - len(piece)]
                    stays = self.steps.get((before, piece))
                    if stays or stays is None and self._follows(before, piece):
                        last.append(piece)
                        break
            path, end = [], len(word)
            while end:
                path.append(self.coded[last[end]])
                end -= len(last[end])
            self.known[word] = b"".join(reversed(path))
            previous = word

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [MARKED_WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        distinct = set().union(*split)
        fresh = distinct - self.known.keys()
        if len(self.known) + len(fresh) > KNOWN_WORDS:
            self.known.clear()
            fresh = distinct
        self._learn(list(fresh))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


_CODECS: dict[bytes, PieceCodec] = {}


def codec_for(model: bytes) -> PieceCodec:
    """The codec of a model file's content, kept for later tasks of the same worker."""
    if model not in _CODECS:
        _CODECS.clear()
        _CODECS[model] = PieceCodec(model)
    return _CODECS[model]


def piece_model(path: str | None = None) -> bytes:
    """A model file's content, by default that of the folder TOKENIZER_DIR, for sending it to the tasks."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    codec = codec_for(model)
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            texts = [text or "" for text in batch.column("_text").to_pylist()]
            encoded = codec.encode_all(texts)
            ids = np.frombuffer(b"".join(encoded), "<i4")
            ends = np.cumsum([0] + [len(e) // 4 for e in encoded], dtype=np.int32)
            back = [codec.decode(ids[a:b].tolist()) == text for a, b, text in zip(ends, ends[1:], texts)]
            names = [n for n in batch.schema.names if n != "_text"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)),
                 pa.array(back, pa.bool_())], names=[*names, "ids", "lossless"])


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", **keys: Column) -> DataFrame:
    """One row per document: the columns ``keys``, the ids of its whole text, and whether they give it back.

    Null text is empty. Only a text that holds the white-space mark itself is not given
    back, since the mark decodes to a space.
    """
    chosen = docs.select(*[c.alias(k) for k, c in keys.items()], F.col(text).alias("_text"))
    ddl = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in chosen.schema.fields if f.name != "_text")
    return chosen.mapInArrow(partial(_encode, model=model), ddl + "ids array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """``encoded`` with the text of its ids in a column ``decoded``; null ids give null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model)
        for batch in batches:
            texts = [None if row is None else codec.decode(row) for row in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])
    ddl = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema.fields)
    return encoded.mapInArrow(decode, ddl + "decoded string")


def encode_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document of the corpus."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), piece_model(), doc_id=F.col("doc_id"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "lossless")
