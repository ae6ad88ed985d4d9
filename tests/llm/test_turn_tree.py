import hashlib
from collections import defaultdict

import numpy as np
import pytest

from streetlens.llm.turn_tree import ordered_conversations, prefix_tree

TABLE = "conv_id long, turn long, role string, text string, depth int"


def made_up_turns() -> list[tuple]:
    """Conversations of few different turns, one of which a third of them share, with nulls and repeated numbers."""
    draw = np.random.default_rng(6)
    rows = []
    for conv_id in range(300):
        said = ["same"] * 3 if conv_id % 3 == 0 else [str(draw.choice(["a", "é", "", "b"])) for _ in range(draw.integers(1, 6))]
        rows += [(conv_id, turn, "user" if turn % 2 else "assistant", text, 0) for turn, text in enumerate(said)]
    return rows + [(400, None, None, None, 0), (400, 1, "user", "a", 0), (401, 1, "b", "x", 0), (401, 1, "a", "y", 0),
                   (402, 0, "user", "long" * 30_000, 0), *((403, turn, "user", "on", 0) for turn in range(300))]


def tree_by_hand(rows) -> list[tuple]:
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, said in turns.items():
        said = tuple(turn[2:] for turn in sorted(said))
        for depth in range(len(said) + 1):
            members[said[:depth]].append((conv_id, len(said)))
            if depth:
                children[said[:depth - 1]].add(said[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    least = {node: min(inside)[0] for node, inside in members.items()}
    ends = {node: ",".join(str(i) for i, size in sorted(inside) if size == len(node)) for node, inside in members.items()}
    return sorted((least[n], len(n), least[n[:-1]] if n else -1, len(members[n]), len(children.get(n, ())), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n in members)


@pytest.mark.parametrize("ranges", [1, 30])
def test_tree_equals_one_by_hand(spark, ranges):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = prefix_tree(ordered_conversations(spark.createDataFrame(made_up_turns(), TABLE))).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found) == tree_by_hand(made_up_turns())


def test_conversations_without_turns_and_empty_tables(spark):
    none = spark.createDataFrame([(3, []), (1, [])], "conv_id long, turns array<struct<role:string,text:string>>")
    assert [tuple(r) for r in prefix_tree(none).collect()] == [
        (1, 0, None, 2, 0, 1, 0, hashlib.sha256(b"1,3").hexdigest())]
    assert prefix_tree(none.limit(0)).count() == 0
