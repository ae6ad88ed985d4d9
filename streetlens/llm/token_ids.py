"""Token ids of whole texts, one white-space-delimited chunk at a time."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

CACHED_CHUNKS = 1_000_000
TEXTS_AT_ONCE = 500
DIVIDER = b"\x01"
SPECIAL = b"<|"


class ChunkEncoder:
    """Ids of texts from a lower-casing tokenizer that never joins characters across white space.

    Such a tokenizer gives a text the ids of its chunks one after another, so each
    distinct chunk is encoded once and remembered as little-endian 32-bit ids. New
    chunks are encoded in one call, with a divider between them that has an id of
    its own. Texts that hold the divider or may hold a special token go through the
    tokenizer as they are. The table empties itself at ``CACHED_CHUNKS`` entries,
    which bounds its memory and changes no id.
    """

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        (self.divider,) = self._ids(DIVIDER)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: bytes) -> np.ndarray:
        (encoded,) = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
        return np.array(encoded.ids, "<u4")

    def _learn(self, chunks: list[bytes]) -> None:
        ids = self._ids((b" " + DIVIDER + b" ").join(chunks))
        cuts = 4 * np.flatnonzero(ids == self.divider)
        data = ids.tobytes()
        pieces = map(slice, [0, *(cuts + 4).tolist()], [*cuts.tolist(), len(data)])
        self.known.update(zip(chunks, map(data.__getitem__, pieces), strict=True))

    def encode_all(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit numbers."""
        texts = iter(texts)
        while some := list(islice(texts, TEXTS_AT_ONCE)):
            plain = [None if SPECIAL in text or DIVIDER in text else text.lower().split() for text in some]
            chunks = set().union(*filter(None, plain))
            if len(self.known) + len(chunks) > CACHED_CHUNKS:
                self.known.clear()
            if fresh := list(chunks - self.known.keys()):
                self._learn(fresh)
            look_up = self.known.__getitem__
            for text, words in zip(some, plain):
                yield self._ids(text).tobytes() if words is None else b"".join(map(look_up, words))


def tokenizer_model(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default one of the folder TOKENIZER_DIR.

    The Spark driver reads it and sends it along with the tasks, so executors
    need no such file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder_for(model: str) -> ChunkEncoder:
    """The encoder of a tokenizer's JSON text, kept for later tasks of the same worker."""
    if model not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[model] = ChunkEncoder(model)
    return _ENCODERS[model]
