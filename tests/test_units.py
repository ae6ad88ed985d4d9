"""Hand-built rows for the expressions and operators, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F
from streetlens.functions.numbers import round1, trend_label, yoy_pct
from streetlens.functions.text import humanise, postcode_key, slug
from streetlens.operators.dedupe import dedupe_by_persistent_id
from streetlens.operators.spatial import within_radius
from streetlens.operators.street_rows import split_fields, split_street_rows, validate_street_rows


def brute_split(line: str) -> list[str]:
    """The feed's rule written out directly: a comma splits when an even number
    of quotes precede it; quotes are then removed and U+0000-U+0020 trimmed."""
    fields, cur, quotes = [], [], 0
    for ch in line:
        if ch == "," and quotes % 2 == 0:
            fields.append("".join(cur))
            cur = []
            continue
        if ch == '"':
            quotes += 1
        cur.append(ch)
    fields.append("".join(cur))
    strip = "".join(chr(i) for i in range(0x21))
    return [f.replace('"', "").strip(strip) for f in fields]


# made-up street-file lines with quoting and layout edge cases
LINES = [
    ',2024-01,F,F,-5.93,54.6,On or near Mill Lane,,,Anti-social behaviour,,',
    ',,F,F,-5.93,54.604,"On or near ""Old"" Quay, East",,,Criminal damage and arson,Under investigation,',
    ',2023-12,F,F,-5.93,54.605,On or near King\'s Row,,,Burglary',
    ',2024-01,F,F,-5.93,54.6,On or near Mill Lane,',
    ',2024-01,F,F,,,No Location,,,Robbery,,',
    ',2024-01,F,F,west,54.6,On or near Mill Lane,,,Robbery,,',
    ',2024-01,F,F,NaN,Infinity,x,,,Robbery,,',
    'a"b,c"d,"",\t x \t,\r',
    ',2024-01,F,F,-5.93,54.6,On or near Mill Lane,,',
    '"unbalanced, quote,here',
]


def test_split_matches_brute_force(spark):
    df = spark.createDataFrame([(s,) for s in LINES], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [brute_split(s) for s in LINES]


def test_validate_reasons(spark):
    rows = [("2024-01", i + 1, s) for i, s in enumerate(LINES[:7])]
    df = spark.createDataFrame(rows, "source_month string, line_no int, line string")
    out = validate_street_rows(split_street_rows(df)).orderBy("line_no").collect()
    assert [r["reason"] for r in out] == [None, None, None, "short_row", "bad_coordinates", "bad_coordinates",
                                          "bad_coordinates"]
    assert out[1]["location"] == "On or near Old Quay, East"
    assert out[2]["crime_type"] == "Burglary" and out[2]["outcome"] == ""


def test_slug_and_humanise(spark):
    df = spark.createDataFrame([("Criminal damage and arson",), ("Anti-social behaviour",), ("",), (None,)], "x string")
    assert [r[0] for r in df.select(slug("x")).collect()] == [
        "criminal-damage-and-arson", "anti-social-behaviour", "", None]
    df2 = spark.createDataFrame([("anti-social-behaviour",), ("a--b-",), ("oTHER-theft",)], "x string")
    assert [r[0] for r in df2.select(humanise("x")).collect()] == ["Anti Social Behaviour", "A B", "OTHER Theft"]


def test_postcode_key(spark):
    df = spark.createDataFrame([(" bt1 1aa ",), ("BT1\t1AA",), ("bt1 1aa",), ("BT11AA",)], "x string")
    assert {r[0] for r in df.select(postcode_key("x")).collect()} == {"BT11AA"}


def test_radius_join_equals_brute_force(spark):
    import math
    import random
    rnd = random.Random(7)
    points = [(i, 54.6 + rnd.uniform(-0.03, 0.03), -5.93 + rnd.uniform(-0.05, 0.05)) for i in range(400)]
    points += [(1000, None, -5.93), (1001, float("nan"), -5.93), (1002, 54.6, float("inf"))]
    probes = [("A", 54.6, -5.93), ("B", 54.61, -5.95), ("C", 54.585, -5.90), ("D", None, 1.0)]
    pdf = spark.createDataFrame(points, "id int, latitude double, longitude double")
    qdf = spark.createDataFrame(probes, "postcode string, probe_lat double, probe_lng double")
    got = {(r["postcode"], r["id"]) for r in within_radius(pdf, qdf, 900.0).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
        return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))
    want = {(q[0], p[0]) for q in probes for p in points
            if None not in (q[1], p[1], p[2]) and all(math.isfinite(v) for v in (p[1], p[2]))
            and hav(q[1], q[2], p[1], p[2]) <= 900.0}
    assert got == want and len(want) > 50


def test_rounding_and_trend(spark):
    rows = [(12, 10, 20.0, "INCREASING"), (11, 10, 10.0, "STABLE"), (2751, 2500, 10.0, "STABLE"),
            (9, 10, -10.0, "STABLE"), (8, 10, -20.0, "DECREASING"), (5, 0, None, "STABLE")]
    df = spark.createDataFrame([r[:2] for r in rows], "c long, p long")
    got = df.select(yoy_pct("c", "p").alias("y"), trend_label(yoy_pct("c", "p")).alias("t")).collect()
    assert [(r["y"], r["t"]) for r in got] == [(r[2], r[3]) for r in rows]
    avg = spark.createDataFrame([(3,), (9,)], "n long").select(round1(F.col("n") / 12.0)).collect()
    assert [r[0] for r in avg] == [0.2, 0.8]


def test_dedupe_by_persistent_id_keeps_null_ids(spark):
    from streetlens.schemas import CRIMES_SCHEMA
    base = dict.fromkeys([f.name for f in CRIMES_SCHEMA.fields])
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [dict(base, persistent_id="x", scraped_at=t1, outcome_category="old", category="a", category_name="A"),
            dict(base, persistent_id="x", scraped_at=t2, outcome_category="new", category="a", category_name="A"),
            dict(base, persistent_id=None, scraped_at=t1, category="b", category_name="B"),
            dict(base, persistent_id=None, scraped_at=t1, category="b", category_name="B")]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], CRIMES_SCHEMA)
    out = dedupe_by_persistent_id(df).collect()
    assert len(out) == 3
    assert [r["outcome_category"] for r in out if r["persistent_id"] == "x"] == ["new"]


def test_radius_join_salted_path_equals_broadcast_path(spark, monkeypatch):
    """Forcing the shuffled (salted) join gives the same pairs as the broadcast one."""
    import streetlens.operators.broadcast as b
    import random
    rnd = random.Random(9)
    # many made-up points on one node (a hot cell) plus a scatter
    pts = [(i, 54.6, -5.93) for i in range(300)] + [(1000 + i, 54.6 + rnd.uniform(-0.02, 0.02),
                                                     -5.93 + rnd.uniform(-0.03, 0.03)) for i in range(300)]
    probes = [(f"P{i}", 54.6 + rnd.uniform(-0.01, 0.01), -5.93 + rnd.uniform(-0.01, 0.01)) for i in range(20)]
    pdf = spark.createDataFrame(pts, "id int, latitude double, longitude double")
    qdf = spark.createDataFrame(probes, "postcode string, probe_lat double, probe_lng double")
    wide = {(r["postcode"], r["id"]) for r in within_radius(pdf, qdf, 700.0).collect()}
    monkeypatch.setattr(b, "BROADCAST_MAX_ROWS", 0)
    salted = within_radius(pdf, qdf, 700.0)
    assert "_salt" in salted._jdf.queryExecution().analyzed().toString()
    assert sorted((r["postcode"], r["id"]) for r in salted.collect()) == sorted(wide)


def test_only_busy_cells_repeat_their_probes(spark, monkeypatch):
    from streetlens.operators import spatial
    monkeypatch.setattr(spatial, "BUSY_CELL", 10)
    pts = spark.createDataFrame([(1, 1)] * 35 + [(2, 2)] * 10, "_cy long, _cx long")
    cells = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "_cy long, _cx long")
    salted, repeated = spatial._salted(pts, cells)
    assert {(r["_cy"], r["count"]) for r in repeated.groupBy("_cy").count().collect()} == {(1, 4), (2, 1), (3, 1)}
    assert salted.join(repeated, ["_cy", "_cx", "_salt"]).count() == pts.count()


def test_wide_circles_touch_few_cells(spark):
    from streetlens.operators.spatial import CELL_DEG, cell_size, probe_cells
    probe = spark.createDataFrame([(54.6, -5.93)], "lat double, lng double")
    assert cell_size(500) == CELL_DEG and cell_size(1609.344) == 3 * CELL_DEG
    assert probe_cells(probe, "lat", "lng", F.lit(1609.344), cell_size(1609.344)).count() <= 9
