"""Points inside user-drawn rings (even-odd rule, planar lat/lng).

A ring is text 'lat,lng:lat,lng:...'. Each area is given the grid cells of its
bounding box at the finest of a few fixed cell sizes that keeps it to at most
MAX_AREA_CELLS cells; a larger area gets the one cell of the last level, which
holds every point. Points are reduced to distinct street nodes first, carry
their cell at every level, and equi-join the boxes on (level, cell). Rings join
the points that lie in their box, so vertices are never copied per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import DECIMAL_TEXT, is_finite
from .broadcast import broadcast_if_small
from .spatial import finite_points

LEVEL_CELLS_DEG = (0.01, 0.1, 1.0, 10.0)
MAX_AREA_CELLS = 4096


def parse_rings(areas: DataFrame) -> DataFrame:
    """Add ``ring`` (array of struct(lat, lng), closing repeat dropped) and
    ``invalid_reason`` (NULL for a usable ring)."""
    tokens = F.split(F.col("poly"), ":", -1)
    parts = F.transform(tokens, lambda t: F.transform(F.split(t, ",", -1), lambda x: F.regexp_replace(x, r"^\s+|\s+$", "")))
    first, second = (lambda p: F.get(p, 0)), (lambda p: F.get(p, 1))
    ok_token = lambda p: F.coalesce(
        (F.size(p) == 2) & first(p).rlike(DECIMAL_TEXT) & second(p).rlike(DECIMAL_TEXT)
        & is_finite(first(p).try_cast("double")) & is_finite(second(p).try_cast("double")), F.lit(False))
    verts = F.transform(parts, lambda p: F.struct(first(p).try_cast("double").alias("lat"),
                                                  second(p).try_cast("double").alias("lng")))
    n = F.size(verts)
    closed = (n > 1) & (F.element_at(verts, 1) == F.element_at(verts, -1))
    ring = F.when(closed, F.slice(verts, 1, n - 1)).otherwise(verts)
    all_ok = F.forall(parts, ok_token)
    reason = (F.when(F.col("poly").isNull(), "empty")
              .when(~all_ok, "bad_vertex")
              .when(F.size(F.col("ring")) < 3, "too_few_vertices"))
    return areas.withColumn("ring", ring).withColumn("invalid_reason", reason)


def invalid_areas(areas: DataFrame) -> DataFrame:
    return parse_rings(areas).where(F.col("invalid_reason").isNotNull()).select("area_id", "poly", "invalid_reason")


def inside(ring: Column, lat: Column, lng: Column) -> Column:
    """Even-odd test: odd count of edges that straddle ``lat`` and cross it at a
    longitude greater than ``lng``. The point rides in the fold's accumulator,
    so the lambdas reference only their own variables."""
    n = F.size(ring)
    following = F.concat(F.slice(ring, 2, n), F.slice(ring, 1, 1))
    edges = F.zip_with(ring, following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    zero = F.struct(F.lit(0).alias("c"), lat.alias("y"), lng.alias("x"))

    def step(acc, e):
        a, b, y, x = e["a"], e["b"], acc["y"], acc["x"]
        straddles = (a["lat"] > y) != (b["lat"] > y)
        cross = a["lng"] + (y - a["lat"]) * (b["lng"] - a["lng"]) / (b["lat"] - a["lat"])
        hit = F.when(straddles & (cross > x), 1).otherwise(0)
        return F.struct((acc["c"] + hit).alias("c"), y.alias("y"), x.alias("x"))

    return F.aggregate(edges, zero, step, lambda acc: acc["c"] % 2 == 1)


def _cell(degrees: Column, level: int) -> Column:
    """Cell number at a level; the level after the last cell size has a single cell."""
    return F.floor(degrees / LEVEL_CELLS_DEG[level]) if level < len(LEVEL_CELLS_DEG) else F.lit(0).cast("long")


def _area_cells(rings: DataFrame) -> DataFrame:
    """Bounding box of each ring and the cells it touches."""
    lats = F.transform("ring", lambda v: v["lat"])
    lngs = F.transform("ring", lambda v: v["lng"])
    b = rings.select("ring_key", F.array_min(lats).alias("lat0"), F.array_max(lats).alias("lat1"),
                     F.array_min(lngs).alias("lng0"), F.array_max(lngs).alias("lng1"))
    farthest = F.greatest(*[F.abs(c) for c in ("lat0", "lat1", "lng0", "lng1")])
    covered = _level_cells(len(LEVEL_CELLS_DEG))
    for i in reversed(range(len(LEVEL_CELLS_DEG))):
        size = LEVEL_CELLS_DEG[i]
        most = ((F.col("lat1") - F.col("lat0")) / size + 2) * ((F.col("lng1") - F.col("lng0")) / size + 2)
        covered = F.when((farthest <= 1000) & (most <= MAX_AREA_CELLS), _level_cells(i)).otherwise(covered)
    return (b.withColumn("_c", covered).withColumn("_cy", F.explode("_c.ys")).withColumn("_cx", F.explode("_c.xs"))
            .withColumn("_lvl", F.col("_c.lvl")).drop("_c"))


def _level_cells(level: int) -> Column:
    span = lambda low, high: F.sequence(_cell(F.col(low), level), _cell(F.col(high), level))
    return F.struct(F.lit(level).alias("lvl"), span("lat0", "lat1").alias("ys"), span("lng0", "lng1").alias("xs"))


def nodes_in_areas(nodes: DataFrame, areas: DataFrame) -> DataFrame:
    """(area columns, node columns) for every node inside a valid area."""
    valid = (parse_rings(areas).where(F.col("invalid_reason").isNull()).drop("invalid_reason")
             .withColumn("ring_key", F.sha2("poly", 256)))
    rings = valid.groupBy("ring_key").agg(F.first("ring").alias("ring"))
    cells = broadcast_if_small(_area_cells(rings))
    levels = F.array(*[F.struct(F.lit(i).alias("lvl"), _cell(F.col("latitude"), i).alias("cy"),
                                _cell(F.col("longitude"), i).alias("cx")) for i in range(len(LEVEL_CELLS_DEG) + 1)])
    pts = (finite_points(nodes).withColumn("_l", F.explode(levels))
           .select(*nodes.columns, F.col("_l.lvl").alias("_lvl"), F.col("_l.cy").alias("_cy"), F.col("_l.cx").alias("_cx")))
    box = ((F.col("latitude") >= F.col("lat0")) & (F.col("latitude") <= F.col("lat1"))
           & (F.col("longitude") >= F.col("lng0")) & (F.col("longitude") <= F.col("lng1")))
    boxed = pts.join(cells, ["_lvl", "_cy", "_cx"]).where(box).select("ring_key", *nodes.columns)
    hits = (boxed.join(rings, "ring_key").where(inside(F.col("ring"), F.col("latitude"), F.col("longitude")))
            .drop("ring"))
    return valid.select("ring_key", *areas.columns).join(hits, "ring_key").drop("ring_key")


def crimes_in_polygon(crimes: DataFrame, areas: DataFrame, month: str) -> DataFrame:
    """Incidents of one month (exact crime_month text) inside each valid area;
    repeated rows are kept. Work is done on distinct nodes, then rows rejoin."""
    rows = crimes.where(F.col("crime_month") == month)
    nodes = finite_points(rows).select("latitude", "longitude").distinct()
    hits = nodes_in_areas(nodes, areas.select("area_id", "poly")).select("area_id", "latitude", "longitude")
    out = rows.join(broadcast_if_small(hits), ["latitude", "longitude"])
    return out.select("area_id", "persistent_id", "api_id", "category", "street_name", "latitude", "longitude")


def area_category_breakdown(crimes: DataFrame, areas: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Trailing-window incidents inside each valid area per category name."""
    from ..functions.dates import in_trailing_window
    counts = (finite_points(crimes).where(in_trailing_window("crime_date", as_of, months))
              .groupBy("latitude", "longitude", "category_name").agg(F.count(F.lit(1)).alias("cnt")))
    nodes = counts.select("latitude", "longitude").distinct()
    hits = nodes_in_areas(nodes, areas.select("area_id", "poly")).select("area_id", "latitude", "longitude")
    j = counts.join(hits, ["latitude", "longitude"])
    return (j.groupBy("area_id", "category_name").agg(F.sum("cnt").alias("total"))
            .orderBy("area_id", F.col("total").desc(), "category_name"))
