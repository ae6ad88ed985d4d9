import numpy as np

from streetlens.llm import rotated_codes


def linked_by_hand(vectors: dict) -> dict:
    ids = np.array(sorted(vectors))
    unit = np.stack([vectors[i] / np.linalg.norm(vectors[i]) for i in ids])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    least = ids.copy()
    for _ in ids:
        least = np.minimum(least, np.where(linked, least, ids.max()).min(axis=1))
    return {int(i): (int(n), int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), least)}


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(rotated_codes, "BLOCK_VECTORS", 100)  # clusters in several blocks
    draw = np.random.default_rng(8)
    around = lambda spread, count: draw.normal(size=32) + spread * draw.normal(size=(count, 32))
    rows = np.concatenate([draw.normal(size=(800, 32)), around(0.05, 300), around(0.24, 400), np.repeat(around(0, 1), 60, axis=0)])
    vectors = {i: v * 10.0 ** draw.integers(-3, 3) for i, v in enumerate(rows[draw.permutation(len(rows))])}
    odd = {5000: None, 5001: [], 5002: [0.0] * 32, 5003: [1.0] * 31 + [float("nan")], 5004: [None] * 32,
           5005: [1.0] * 31 + [float("inf")], 5006: [3.0], 5007: [7.0, 0.0, 0.0], 5008: [1e200] * 32}
    table = spark.createDataFrame([(i, v.tolist(), i) for i, v in vectors.items()] + [(i, v, 0) for i, v in odd.items()],
                                  "vec_id long, embedding array<double>, n long")
    found = {r.vec_id: tuple(r)[1:] for r in rotated_codes.near_vectors(table).collect()}
    assert found == linked_by_hand(vectors) | {i: (0, i, True) for i in odd}
    assert rotated_codes.near_vectors(table.limit(0)).count() == 0


def test_rows_without_id_or_with_equal_ids(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0])],
                                  "vec_id long, embedding array<double>")
    found = sorted((tuple(r) for r in rotated_codes.near_vectors(table).collect()), key=str)
    assert found == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, None)]


def test_estimates_are_right_on_average_and_within_their_bound():
    draw = np.random.default_rng(9)
    a = draw.normal(size=(4000, 64))
    b = a + 0.3 * draw.normal(size=(4000, 64))
    both = np.concatenate([a, b])
    both /= np.linalg.norm(both, axis=1, keepdims=True)
    estimates = rotated_codes.Estimates(rotated_codes.packed(*rotated_codes.encode(both)))
    one, other = estimates.vectors
    true = (both[:4000] * both[4000:]).sum(axis=1)
    error = (one[:4000] * other[4000:]).sum(axis=1) - true
    assert abs(error.mean()) < 0.003 and error.std() < 0.1
    places = np.arange(4000)
    assert estimates.may_reach(places, places + 4000, true).all()
    assert not estimates.may_reach(places, (places + 1) % 4000, np.full(4000, 0.95)).any()
