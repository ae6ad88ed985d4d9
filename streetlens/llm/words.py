"""Words of UTF-8 texts as 64-bit hashes, for tasks that compare word sequences.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is what ``bytes.split()`` cuts at.
"""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 400_000


class WordHashes(dict):
    """The eight bytes of each word's hash, remembered because words repeat within a corpus.

    The table empties itself when it holds ``CACHED_WORDS`` words, which bounds
    its memory and changes no hash.
    """

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_digest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash for each run of ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for i in range(1, size):
        out ^= out >> np.uint64(31)
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[i:i + count]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out
