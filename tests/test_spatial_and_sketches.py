"""Polygons, nearest postcodes, clusters and sketches against brute force."""

import math
import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from streetlens.llm.components import component_labels
from streetlens.operators import radius_totals
from streetlens.operators.clusters import connected_components
from streetlens.operators.spatial import within_radius
from streetlens.operators.nearest import nearest_points
from streetlens.operators.polygons import invalid_areas, nodes_in_areas
from streetlens.operators.sketches import approx_distinct, heavy_hitters
from streetlens.plans import advanced_reports
from tests.compare import assert_same_rows
from tests.conftest import sf_dir


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(min(1.0, h)))


def test_concave_ring(spark):
    areas = spark.createDataFrame([("a", "0,0:0,4:4,4:2,2:4,0"), ("closed", "0,0: 0,4 :4,4:2,2:4,0:0,0"),
                                   ("dangling", "0,0:0,4:4"), ("two", "0,0:1,1")], "area_id string, poly string")
    pts = spark.createDataFrame([(1.0, 2.0), (3.0, 0.5), (3.0, 2.0), (5.0, 1.0)], "latitude double, longitude double")
    got = {(r["area_id"], r["latitude"], r["longitude"]) for r in nodes_in_areas(pts, areas).collect()}
    assert got == {("a", 1.0, 2.0), ("a", 3.0, 0.5), ("closed", 1.0, 2.0), ("closed", 3.0, 0.5)}
    bad = {r["area_id"]: r["invalid_reason"] for r in invalid_areas(areas).collect()}
    assert bad == {"dangling": "bad_vertex", "two": "too_few_vertices"}


def test_large_area_uses_coarse_cells(spark):
    # a made-up ring covering a whole region must still find points without
    # exploding into fine cells
    areas = spark.createDataFrame([("big", "50,-10:50,10:60,10:60,-10")], "area_id string, poly string")
    pts = spark.createDataFrame([(54.6, -5.93), (49.0, 0.0)], "latitude double, longitude double")
    got = [(r["latitude"], r["longitude"]) for r in nodes_in_areas(pts, areas).collect()]
    assert got == [(54.6, -5.93)]


def test_nearest_matches_brute_force(spark):
    rnd = random.Random(3)
    # made-up postcodes at random points
    gaz = [(f"BT{i} {i}AA", 54.0 + rnd.uniform(0, 1), -6.5 + rnd.uniform(0, 1.5)) for i in range(60)]
    gaz += [("BT99 9ZZ", None, None), ("TIE 1", 54.5, -6.0), ("TIE 0", 54.5, -6.0)]
    nodes = [(54.0 + rnd.uniform(-0.5, 1.5), -6.5 + rnd.uniform(-1, 2.5)) for _ in range(300)] + [(54.5, -6.0), (10.0, 100.0)]
    gdf = spark.createDataFrame(gaz, "postcode string, latitude double, longitude double")
    ndf = spark.createDataFrame(nodes, "latitude double, longitude double")
    got = {(r["latitude"], r["longitude"]): r["nearest_postcode"] for r in nearest_points(ndf, gdf).collect()}
    usable = [g for g in gaz if g[1] is not None]
    for lat, lng in nodes:
        want = min(usable, key=lambda g: (hav(lat, lng, g[1], g[2]), g[0]))[0]
        assert got[(lat, lng)] == want
    assert got[(54.5, -6.0)] == "TIE 0"


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    n = 80
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(60)] + [(i, i + 1) for i in range(20)]
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {i: min(j for j in range(n) if find(j) == find(i)) for i in range(n)}
    v = spark.createDataFrame([(i,) for i in range(n)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == want


def test_hotspot_clusters_chain(spark):
    from streetlens.schemas import CRIMES_SCHEMA
    import datetime as dt
    names = [f.name for f in CRIMES_SCHEMA.fields]
    def row(lat, lng):
        r = dict.fromkeys(names)
        r.update(latitude=lat, longitude=lng, crime_date=dt.date(2024, 3, 1), category="x", category_name="X")
        return tuple(r.values())
    # three nodes 200 m apart in a chain (A-B, B-C linked, A-C not) and one far node
    step = 200 / 111195.08
    pts = [(54.6, -5.93)] * 30 + [(54.6 + step, -5.93)] * 25 + [(54.6 + 2 * step, -5.93)] * 40 + [(55.0, -6.0)] * 20
    pts += [(54.7, -5.9)] * 5
    df = spark.createDataFrame([row(*p) for p in pts], CRIMES_SCHEMA)
    out = {(r["latitude"], r["longitude"]): r for r in advanced_reports.hotspot_clusters(df, "2024-06-01").collect()}
    assert len(out) == 4
    a = out[(54.6, -5.93)]
    assert (a["cluster_nodes"], a["cluster_incidents"], a["cluster_lat"]) == (3, 95, 54.6 + 2 * step)
    assert out[(55.0, -6.0)]["cluster_nodes"] == 1


def test_sketch_bounds(spark):
    crimes = spark.read.parquet(f"{sf_dir('0.1')}/crimes.parquet")
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in
                             ("street_name", "latitude", "longitude")])
    exact = crimes.groupBy("postcode_district", "crime_month").agg(F.count_distinct(key).alias("ex"))
    est = approx_distinct(crimes, ["postcode_district", "crime_month"], ["street_name", "latitude", "longitude"])
    j = exact.join(est, ["postcode_district", "crime_month"], "full")
    assert j.where(F.col("ex").isNull() | F.col("est").isNull()).count() == 0
    assert j.where((F.col("ex") <= 100) & (F.col("ex") != F.col("est"))).count() == 0
    assert j.where((F.col("ex") > 100) & (F.abs(F.col("est") - F.col("ex")) > 0.05 * F.col("ex"))).count() == 0

    phi = 0.001
    n = crimes.count()
    cols = ["street_name", "latitude", "longitude"]
    counts = crimes.groupBy(*cols).agg(F.count(F.lit(1)).alias("c"))
    got = heavy_hitters(crimes.repartition(7), cols, phi)
    cond = [counts[c].eqNullSafe(got[c]) for c in cols]
    j = counts.join(got, cond, "full")
    assert j.where(F.col("c").isNull()).count() == 0
    assert j.where((F.col("c") >= phi * n) & F.col("est_count").isNull()).count() == 0
    assert j.where((F.col("c") < phi * n / 2) & F.col("est_count").isNotNull()).count() == 0
    assert j.where(F.col("est_count").isNotNull() & ((F.col("est_count") > F.col("c"))
                   | (F.col("est_count") < F.col("c") - phi * n / 2))).count() == 0


def test_sampled_shares_within_bound(spark):
    crimes = spark.read.parquet(f"{sf_dir('0.1')}/crimes.parquet")
    n_all = crimes.count()
    true = {r["category"]: r["n"] / n_all for r in crimes.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = advanced_reports.sampled_category_shares(crimes, 0.1, 11).collect()
    n = sum(r["sampled"] for r in out)
    assert n >= 10000
    for r in out:
        p = true[r["category"]]
        if p >= 0.01:
            assert abs(r["est_share"] - p) <= 4 * math.sqrt(p * (1 - p) / n)
    again = advanced_reports.sampled_category_shares(crimes, 0.1, 11).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out))


def test_nearest_district_matches_sql(spark):
    data = sf_dir("0.001")
    df = advanced_reports.assign_nearest_district_job(spark, data)
    assert_same_rows(df, advanced_reports.ASSIGN_NEAREST_DISTRICT_SQL, data)


def test_forecast_shape(spark):
    out = advanced_reports.district_crime_forecast_job(spark, sf_dir("0.01")).collect()
    assert out and all(r["lower"] <= r["forecast"] <= r["upper"] for r in out)
    assert {r["history_months"] for r in out} == {24}


def test_forecast_interval_covers_held_out_months(spark):
    """Fit on history that ends three months early and check the held-out
    monthly counts against the 95% intervals."""
    crimes = spark.read.parquet(f"{sf_dir('0.1')}/crimes.parquet")
    import datetime as dt
    last = dt.date(2024, 3, 1)
    first = dt.date(2022, 4, 1)
    fc = advanced_reports.district_crime_forecast(crimes, 3, 24, first, last)
    actual = (crimes.where(F.col("crime_date").between(dt.date(2024, 4, 1), dt.date(2024, 6, 1)))
              .groupBy("postcode_district", F.col("crime_date").alias("month_start")).agg(F.count(F.lit(1)).alias("y")))
    j = fc.join(actual, ["postcode_district", "month_start"], "left").fillna(0, ["y"])
    rows = j.collect()
    covered = sum(1 for r in rows if r["lower"] <= r["y"] <= r["upper"])
    assert len(rows) > 100 and covered / len(rows) >= 0.8


def test_hotspot_clusters_match_sql(spark):
    data = sf_dir("0.01")
    assert_same_rows(advanced_reports.hotspot_clusters_job(spark, data), advanced_reports.HOTSPOT_CLUSTERS_SQL, data)


def test_totals_within_radius_equal_the_joined_rows(spark, monkeypatch):
    monkeypatch.setattr(radius_totals, "BLOCK_ROWS", 7)
    nodes = spark.range(400).select((54.59 + F.col("id") % 20 / 2000).alias("latitude"), (-5.94 + F.floor(F.col("id") / 20) / 1000).alias("longitude"))
    counts = nodes.crossJoin(spark.createDataFrame([("a", 2), (None, 3)], "label string, cnt long"))
    places = spark.createDataFrame([(i, 54.592 + i / 3000, -5.935 + i / 2500, 150 * (i % 5)) for i in range(20)] + [(99, None, 0.0, 500)],
                                   "id long, probe_lat double, probe_lng double, radius int")
    want = within_radius(counts, places, F.col("radius")).groupBy("id", "label").agg(F.sum("cnt").alias("total"))
    got = radius_totals.totals_within_radius(counts, places)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr) != []


def test_radius_totals_measure_only_nodes_near_the_edge_of_a_circle(monkeypatch):
    measured = []
    exact = radius_totals.haversine_array

    def counted(*points):
        distances = exact(*points)
        measured.append(distances.size)
        return distances

    monkeypatch.setattr(radius_totals, "haversine_array", counted)
    draw = random.Random(5)
    nodes = [{"latitude": 54.58 + draw.random() / 50, "longitude": -5.94 + draw.random() / 50,
              "labels": [{"label": str(i % 3), "cnt": i % 4 + 1}]} for i in range(1000)]
    places = [{"id": i, "probe_lat": 54.585 + draw.random() / 100, "probe_lng": -5.935 + draw.random() / 100,
               "radius": (0.0, 250.0, 500.0, 1000.0, 3e7)[i % 5]} for i in range(100)]
    got = Counter()
    for batch in radius_totals._totals(iter([pa.RecordBatch.from_pylist([{"nodes": nodes, "places": places}])])):
        for row in batch.to_pylist():
            got.update({(row["id"], t["label"]): t["total"] for t in row["totals"]})
    assert sum(measured) < len(nodes) * len(places) / 2

    want = Counter()
    for place in places:
        for node in nodes:
            if hav(place["probe_lat"], place["probe_lng"], node["latitude"], node["longitude"]) <= place["radius"]:
                want[place["id"], node["labels"][0]["label"]] += node["labels"][0]["cnt"]
    assert got == want


def test_total_maps_add_up_over_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(radius_totals, "BLOCK_ROWS", 30)
    counts = spark.range(900).select((54.57 + F.col("id") % 30 / 500).alias("latitude"), (-5.97 + F.floor(F.col("id") / 30) / 500).alias("longitude"),
                                     (F.col("id") % 7).cast("string").alias("label"), (F.col("id") % 5 + 1).alias("cnt"))
    places = spark.createDataFrame([(i, 54.58 + i / 1000, -5.95 + i / 900, 700 * (i % 4)) for i in range(40)],
                                   "id long, probe_lat double, probe_lng double, radius int")
    maps = radius_totals.total_maps_within_radius(counts, places)
    got = [(row["id"], label, total) for row in maps.collect() for label, total in row["totals"].items()]
    assert sorted(got) == sorted(map(tuple, radius_totals.totals_within_radius(counts, places).collect())) != []


def test_size_estimates_of_components_stay_small_over_many_rounds(spark):
    ids = random.Random(4).sample(range(40), 40)
    links = list(zip(ids, ids[1:]))
    nodes = spark.createDataFrame([(i,) for i in ids], "id long")
    found = [connected_components(nodes, spark.createDataFrame(links, "src long, dst long")),
             component_labels(spark.createDataFrame(links, "a long, b long"))]
    for labels in found:
        assert {tuple(row) for row in labels.select("id", "component").collect()} == {(i, 0) for i in ids}
        assert labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40
