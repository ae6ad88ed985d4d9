"""Small made-up documents with odd rows, and the words that tests build them from."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ba", "re", "Mi", "to", "ku", "é", "lan") for b in ("na", "ro", "s", "ti", "vel", "x,", "du.")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", "\n", "  "]) for _ in range(words))


def documents() -> list[tuple]:
    """(doc_id, text, lang, source, n_words) with copies, shared passages, nulls and very short and long texts."""
    base, passage = prose(1, 300), prose(2, 150)
    changed = base.split(" ")
    changed[40:44] = ["other", "words", "stand", "here"]
    rows = [base, base, " ".join(changed), passage + prose(3, 80), prose(4, 60) + passage + prose(5, 10), None, "",
            "   \n ", "one", "ONE", "12 ... 34", prose(6, 20_000), passage + passage, "x" * 900, prose(7, 40),
            "a,b <|endoftext|> \x01 c", "Licensed under the Apache License, Version 2.0.", "released, under\n the MIT license"]
    return [(i, text, None if i == 3 else "en", None if i == 4 else f"s{i % 3}", i) for i, text in enumerate(rows)]


SCHEMA = "doc_id long, text string, lang string, source string, n_words long"
