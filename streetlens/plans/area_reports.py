"""Location reports for whole tables of postcode requests.

Every report resolves the requested postcodes through the gazetteer, then
joins incidents to the resolved points with the grid radius join. Reports that
only count first collapse incidents to street nodes (equal coordinates) with a
count per node and the grouping columns they need, so the hottest node becomes
a handful of rows before any shuffle or distance test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import in_trailing_window
from ..functions.geo import MILE_M
from ..functions.numbers import round1, trend_label, yoy_pct
from ..functions.text import postcode_display
from ..operators.geocode import geocode_requests, probes_from_requests
from ..operators.radius_totals import total_maps_within_radius
from ..operators.spatial import finite_points, probes_renamed, within_radius
from .common import resolve_as_of, tables
from .sql_common import AS_OF_SQL, FINITE_CRIMES_SQL, PROBES_SQL, haversine_sql, round1_sql

DEFAULT_RADIUS_M = 500
DEFAULT_MONTHS = 12
HOTSPOT_K = 20
LADDER_M = (250.0, 500.0, 1000.0, MILE_M)


def node_counts(crimes: DataFrame, dims: list[str], where=None) -> DataFrame:
    """Incidents per street node (latitude, longitude) and ``dims``: column cnt."""
    df = finite_points(crimes)
    if where is not None:
        df = df.where(where)
    return df.groupBy("latitude", "longitude", *dims).agg(F.count(F.lit(1)).alias("cnt"))


def _near(nodes: DataFrame, probes: DataFrame, radius) -> DataFrame:
    return within_radius(nodes, probes_renamed(probes), radius)


def category_breakdown(crimes: DataFrame, probes: DataFrame, as_of,
                       radius_m: float = DEFAULT_RADIUS_M, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Incidents within the radius over the trailing months, per probe postcode
    and category name, largest first. ``recent`` repeats ``total``: both bind
    the same window."""
    nodes = node_counts(crimes, ["category_name"], in_trailing_window("crime_date", as_of, months))
    near = _near(nodes, probes, radius_m)
    return (near.groupBy("postcode", "category_name").agg(F.sum("cnt").alias("total"))
            .withColumn("recent", F.col("total"))
            .orderBy(F.col("total").desc(), "category_name", "postcode"))


def monthly_trend(crimes: DataFrame, probes: DataFrame, as_of,
                  radius_m: float = DEFAULT_RADIUS_M, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Incidents within the radius over the trailing months per probe and month
    label, oldest first; months without incidents are absent."""
    nodes = node_counts(crimes, ["crime_month"], in_trailing_window("crime_date", as_of, months))
    near = _near(nodes, probes, radius_m)
    return (near.groupBy("postcode", "crime_month").agg(F.sum("cnt").alias("total"))
            .orderBy("crime_month", "postcode"))


def _tagged(tag: str, column: str):
    """A value as text that also says which list it is for; NULL gives the tag alone."""
    return F.concat(F.lit(tag), F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit("")))


def area_summary(crimes: DataFrame, requests: DataFrame, gazetteer: DataFrame, as_of) -> DataFrame:
    """One summary row per distinct request, with the request's own radius
    (default 500 m) and months (default 12): totals, the category breakdown and
    the monthly trend as ordered lists. Unfound requests get NULL coordinates,
    a total of 0 and two empty lists."""
    geo = geocode_requests(requests, gazetteer)
    req = geo.select(
        "request_id", postcode_display("postcode").alias("postcode"), "found", "matched",
        F.when(F.col("found"), F.col("latitude")).alias("latitude"),
        F.when(F.col("found"), F.col("longitude")).alias("longitude"),
        F.coalesce(F.col("radius_m"), F.lit(DEFAULT_RADIUS_M)).cast("int").alias("radius_metres"),
        F.coalesce(F.col("months"), F.lit(DEFAULT_MONTHS)).cast("int").alias("months_analysed"))
    combos = (req.where("found").select("matched", "latitude", "longitude", "radius_metres", "months_analysed")
              .dropDuplicates(["matched", "radius_metres", "months_analysed"])
              .withColumnRenamed("latitude", "probe_lat").withColumnRenamed("longitude", "probe_lng"))
    # the longest requested window bounds the rows any request can count, so
    # that filter reaches the scan (and prunes date partitions of a stored table)
    longest = req.agg(F.max("months_analysed").alias("m")).collect()[0]["m"]
    window = in_trailing_window("crime_date", as_of, int(longest)) if longest is not None else F.lit(False)
    groups = node_counts(crimes, ["category_name", "crime_month", "crime_date"], window)
    # few different windows are asked for; each gets its own counts per node, and every
    # group counts once for its category and once for its month
    windows = F.broadcast(combos.select("months_analysed").distinct())
    labels = F.array(_tagged("c", "category_name"), _tagged("m", "crime_month"))
    counts = (groups.join(windows, in_trailing_window("crime_date", as_of, F.col("months_analysed")))
              .withColumn("label", F.explode(labels))
              .groupBy("latitude", "longitude", "months_analysed", "label").agg(F.sum("cnt").alias("cnt")))
    keys = ["matched", "radius_metres", "months_analysed"]
    places = combos.select(F.struct(*keys).alias("id"), "probe_lat", "probe_lng", "months_analysed",
                           F.col("radius_metres").alias("radius"))
    totals = total_maps_within_radius(counts, places, same=["months_analysed"]).select("id.*", F.map_entries("totals").alias("t"))
    in_category = lambda x: x["key"].startswith("c")
    label = lambda x: F.when(F.length(x["key"]) > 1, F.substr(x["key"], F.lit(3)))
    lists = totals.select(
        *keys,
        F.sort_array(F.transform(F.filter("t", in_category), lambda x: F.struct(
            (-x["value"]).alias("k"), label(x).alias("category_name"), x["value"].alias("total")))).alias("c"),
        F.sort_array(F.transform(F.filter("t", lambda x: ~in_category(x)), lambda x: F.struct(
            label(x).alias("crime_month"), x["value"].alias("total")))).alias("monthly_trend"))
    lists = lists.select(*keys, "monthly_trend", F.transform("c", lambda x: F.struct(
        x["category_name"].alias("category_name"), x["total"].alias("total"),
        x["total"].alias("recent"))).alias("by_category"))
    cat_type = "array<struct<category_name:string,total:bigint,recent:bigint>>"
    trend_type = "array<struct<crime_month:string,total:bigint>>"
    out = (req.join(lists, keys, "left")
           .withColumn("by_category", F.coalesce("by_category", F.array().cast(cat_type)))
           .withColumn("monthly_trend", F.coalesce("monthly_trend", F.array().cast(trend_type)))
           .withColumn("total_crimes", F.aggregate("by_category", F.lit(0).cast("bigint"),
                                                   lambda acc, x: acc + x["total"])))
    return out.select("request_id", "postcode", "found", "latitude", "longitude", "radius_metres",
                      "months_analysed", "total_crimes", "by_category", "monthly_trend")


def area_summary_documents(summary: DataFrame) -> DataFrame:
    """One JSON document per request, as a service would answer it."""
    doc = F.to_json(F.struct(
        F.col("postcode"), F.col("latitude"), F.col("longitude"),
        F.col("radius_metres").alias("radiusMetres"), F.col("months_analysed").alias("monthsAnalysed"),
        F.col("total_crimes").alias("totalCrimes"), F.col("by_category").alias("byCategory"),
        F.col("monthly_trend").alias("monthlyTrend")))
    return summary.select("request_id", "found", doc.alias("document"))


def nearby_hotspots(crimes: DataFrame, probes: DataFrame, as_of,
                    radius_m: float = DEFAULT_RADIUS_M, k: int = HOTSPOT_K) -> DataFrame:
    """Per probe, the k street locations with most incidents nearby over the
    last twelve months, with every incident's category name (sorted)."""
    window_ok = in_trailing_window("crime_date", as_of, 12) & F.col("street_name").isNotNull()
    nodes = node_counts(crimes, ["street_name", "category_name"], window_ok)
    near = _near(nodes, probes, radius_m)
    loc = ["postcode", "street_name", "latitude", "longitude"]
    groups = near.groupBy(*loc).agg(
        F.sum("cnt").alias("total_crimes"),
        F.collect_list(F.struct("category_name", "cnt")).alias("_cats"))
    w = Window.partitionBy("postcode").orderBy(
        F.col("total_crimes").desc(), "street_name", "latitude", "longitude")
    top = groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    crime_types = F.flatten(F.transform(F.array_sort("_cats"), lambda x: F.array_repeat(
        x["category_name"], x["cnt"].cast("int"))))
    return (top.select("postcode", F.col("rank").cast("int"), "street_name", "latitude", "longitude",
                       "total_crimes", crime_types.alias("crime_types"))
            .orderBy("postcode", "rank"))


def postcode_scorecard(crimes: DataFrame, probes: DataFrame, as_of,
                       radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Per probe: incidents nearby in the last twelve months and the twelve
    before, year-on-year change and label, monthly average and commonest
    category. Probes without incidents get zeros."""
    current = in_trailing_window("crime_date", as_of, 12)
    both = in_trailing_window("crime_date", as_of, 24)
    nodes = node_counts(crimes.withColumn("_cur", current), ["category_name", "_cur"], both)
    near = _near(nodes, probes, radius_m)
    per_cat = near.groupBy("postcode", "category_name").agg(
        F.sum(F.when(F.col("_cur"), F.col("cnt")).otherwise(0)).alias("cur"),
        F.sum(F.when(~F.col("_cur"), F.col("cnt")).otherwise(0)).alias("pri"))
    per_probe = per_cat.groupBy("postcode").agg(
        F.sum("cur").alias("current_12m"), F.sum("pri").alias("prior_12m"),
        F.min(F.when(F.col("cur") > 0, F.struct((-F.col("cur")).alias("k"), "category_name"))).alias("_top"))
    out = (probes.select("postcode").distinct().join(per_probe, "postcode", "left")
           .withColumn("current_12m", F.coalesce("current_12m", F.lit(0)).cast("bigint"))
           .withColumn("prior_12m", F.coalesce("prior_12m", F.lit(0)).cast("bigint")))
    return out.select(
        "postcode", "current_12m", "prior_12m",
        yoy_pct("current_12m", "prior_12m").alias("yoy_change_pct"),
        trend_label(yoy_pct("current_12m", "prior_12m")).alias("trend"),
        round1(F.col("current_12m") / 12.0).alias("avg_crimes_per_month"),
        F.col("_top.category_name").alias("top_category"))


def radius_ladder_counts(crimes: DataFrame, probes: DataFrame, as_of, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Per probe, trailing-window incidents within 250 m, 500 m, 1 km and one
    mile (counts never decrease along the ladder; zeros when none)."""
    nodes = node_counts(crimes, [], in_trailing_window("crime_date", as_of, months))
    near = _near(nodes, probes, max(LADDER_M))
    names = ["within_250", "within_500", "within_1000", "within_1609"]
    sums = [F.sum(F.when(F.col("distance_m") <= r, F.col("cnt")).otherwise(0)).alias(n)
            for r, n in zip(LADDER_M, names)]
    agg = near.groupBy("postcode").agg(*sums)
    out = probes.select("postcode").distinct().join(agg, "postcode", "left")
    return out.select("postcode", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def crimes_within_radius(crimes: DataFrame, probes: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Every (probe, incident) pair within the radius, with the distance; no
    time filter, repeated incident rows give repeated pairs."""
    pts = crimes.select("persistent_id", "api_id", "category_name", "crime_date", "street_name",
                        "latitude", "longitude")
    near = _near(pts, probes, radius_m)
    return near.select("postcode", "persistent_id", "api_id", "category_name", "crime_date",
                       "street_name", "latitude", "longitude", "distance_m")


def crimes_near_point(crimes: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each landed point query answered from the stored table: incidents of the
    queried month (exact text) within one mile of the queried point."""
    points = (payloads.where(F.col("query_lat").isNotNull() & F.col("query_lng").isNotNull())
              .select("payload_id", F.col("query_lat").alias("probe_lat"),
                      F.col("query_lng").alias("probe_lng"), "query_month"))
    pts = crimes.select("persistent_id", "api_id", "category", "street_name", "latitude", "longitude",
                        "crime_month")
    near = within_radius(pts, points, MILE_M, extra_keys=[("crime_month", "query_month")])
    return near.select("payload_id", "persistent_id", "api_id", "category", "street_name",
                       "latitude", "longitude", "distance_m")


# ---- jobs over a data folder -------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    crimes, requests, gazetteer = tables(spark, data_dir, "crimes", "postcode_requests", "gazetteer")
    return crimes, probes_from_requests(requests, gazetteer)


def category_breakdown_job(spark: SparkSession, data_dir: str, as_of=None,
                           radius_m: float = DEFAULT_RADIUS_M, months: int = DEFAULT_MONTHS) -> DataFrame:
    crimes, probes = _inputs(spark, data_dir)
    return category_breakdown(crimes, probes, resolve_as_of(crimes, as_of), radius_m, months)


def monthly_trend_job(spark: SparkSession, data_dir: str, as_of=None,
                      radius_m: float = DEFAULT_RADIUS_M, months: int = DEFAULT_MONTHS) -> DataFrame:
    crimes, probes = _inputs(spark, data_dir)
    return monthly_trend(crimes, probes, resolve_as_of(crimes, as_of), radius_m, months)


def area_summary_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    crimes, requests, gazetteer = tables(spark, data_dir, "crimes", "postcode_requests", "gazetteer")
    return area_summary(crimes, requests, gazetteer, resolve_as_of(crimes, as_of))


def nearby_hotspots_job(spark: SparkSession, data_dir: str, as_of=None,
                        radius_m: float = DEFAULT_RADIUS_M, k: int = HOTSPOT_K) -> DataFrame:
    crimes, probes = _inputs(spark, data_dir)
    return nearby_hotspots(crimes, probes, resolve_as_of(crimes, as_of), radius_m, k)


def postcode_scorecard_job(spark: SparkSession, data_dir: str, as_of=None,
                           radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    crimes, probes = _inputs(spark, data_dir)
    return postcode_scorecard(crimes, probes, resolve_as_of(crimes, as_of), radius_m)


def radius_ladder_counts_job(spark: SparkSession, data_dir: str, as_of=None,
                             months: int = DEFAULT_MONTHS) -> DataFrame:
    crimes, probes = _inputs(spark, data_dir)
    return radius_ladder_counts(crimes, probes, resolve_as_of(crimes, as_of), months)


def crimes_within_radius_job(spark: SparkSession, data_dir: str,
                             radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    crimes, probes = _inputs(spark, data_dir)
    return crimes_within_radius(crimes, probes, radius_m)


def crimes_near_point_job(spark: SparkSession, data_dir: str) -> DataFrame:
    crimes, payloads = tables(spark, data_dir, "crimes", "api_payloads")
    return crimes_near_point(crimes, payloads)


def geocode_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, gazetteer = tables(spark, data_dir, "postcode_requests", "gazetteer")
    return geocode_requests(requests, gazetteer).select(
        "request_id", "postcode", "normalised", "matched", "latitude", "longitude", "found")


def unresolved_postcodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.geocode import unresolved_postcodes
    requests, gazetteer = tables(spark, data_dir, "postcode_requests", "gazetteer")
    return unresolved_postcodes(requests, gazetteer)


# ---- reference SQL (DuckDB) ----------------------------------------------------

_NEAR_12M_SQL = f"""WITH {AS_OF_SQL}, {PROBES_SQL}, {FINITE_CRIMES_SQL},
near AS (
  SELECT p.postcode, fc.* FROM probes p JOIN fc ON {haversine_sql('p.plat', 'p.plng', 'fc.latitude', 'fc.longitude')} <= 500
  WHERE fc.crime_date >= (SELECT as_of FROM params) - INTERVAL 12 MONTH
)"""

CATEGORY_BREAKDOWN_SQL = _NEAR_12M_SQL + """
SELECT postcode, category_name, count(*) AS total, count(*) AS recent
FROM near GROUP BY postcode, category_name ORDER BY total DESC, category_name, postcode"""

MONTHLY_TREND_SQL = _NEAR_12M_SQL + """
SELECT postcode, crime_month, count(*) AS total FROM near GROUP BY postcode, crime_month
ORDER BY crime_month, postcode"""

NEARBY_HOTSPOTS_SQL = _NEAR_12M_SQL + """,
g AS (
  SELECT postcode, street_name, latitude, longitude, count(*) AS total_crimes,
         list_sort(list(category_name)) AS crime_types
  FROM near WHERE street_name IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT postcode, CAST(row_number() OVER (PARTITION BY postcode ORDER BY total_crimes DESC, street_name,
         latitude, longitude) AS INTEGER) AS rank, street_name, latitude, longitude, total_crimes, crime_types
  FROM g) WHERE rank <= 20 ORDER BY postcode, rank"""

RADIUS_LADDER_COUNTS_SQL = f"""WITH {AS_OF_SQL}, {PROBES_SQL}, {FINITE_CRIMES_SQL},
near AS (
  SELECT p.postcode, {haversine_sql('p.plat', 'p.plng', 'fc.latitude', 'fc.longitude')} AS d
  FROM probes p JOIN fc ON {haversine_sql('p.plat', 'p.plng', 'fc.latitude', 'fc.longitude')} <= 1609.344
  WHERE fc.crime_date >= (SELECT as_of FROM params) - INTERVAL 12 MONTH
)
SELECT p.postcode,
  CAST(count(*) FILTER (WHERE d <= 250) AS BIGINT) AS within_250,
  CAST(count(*) FILTER (WHERE d <= 500) AS BIGINT) AS within_500,
  CAST(count(*) FILTER (WHERE d <= 1000) AS BIGINT) AS within_1000,
  CAST(count(d) FILTER (WHERE d <= 1609.344) AS BIGINT) AS within_1609
FROM probes p LEFT JOIN near n ON n.postcode = p.postcode GROUP BY p.postcode"""

POSTCODE_SCORECARD_SQL = f"""WITH {AS_OF_SQL}, {PROBES_SQL}, {FINITE_CRIMES_SQL},
near AS (
  SELECT p.postcode, fc.category_name,
         fc.crime_date >= (SELECT as_of FROM params) - INTERVAL 12 MONTH AS cur
  FROM probes p JOIN fc ON {haversine_sql('p.plat', 'p.plng', 'fc.latitude', 'fc.longitude')} <= 500
  WHERE fc.crime_date >= (SELECT as_of FROM params) - INTERVAL 24 MONTH
),
per AS (
  SELECT p.postcode, count(n.cur) FILTER (WHERE n.cur) AS c, count(n.cur) FILTER (WHERE NOT n.cur) AS pr
  FROM probes p LEFT JOIN near n ON n.postcode = p.postcode GROUP BY p.postcode
),
top AS (
  SELECT postcode, category_name AS top_category FROM (
    SELECT postcode, category_name, row_number() OVER (PARTITION BY postcode ORDER BY cnt DESC, category_name) AS r
    FROM (SELECT postcode, category_name, count(*) AS cnt FROM near WHERE cur GROUP BY postcode, category_name)
  ) WHERE r = 1
),
pct AS (SELECT *, CASE WHEN pr <> 0 THEN {round1_sql('(c::DOUBLE - pr::DOUBLE) / pr::DOUBLE * 100.0')} END AS y FROM per)
SELECT pct.postcode, CAST(c AS BIGINT) AS current_12m, CAST(pr AS BIGINT) AS prior_12m, y AS yoy_change_pct,
  CASE WHEN y > 10 THEN 'INCREASING' WHEN y < -10 THEN 'DECREASING' ELSE 'STABLE' END AS trend,
  {round1_sql('c::DOUBLE / 12.0')} AS avg_crimes_per_month, top.top_category
FROM pct LEFT JOIN top ON top.postcode = pct.postcode"""

CRIMES_WITHIN_RADIUS_SQL = f"""WITH {PROBES_SQL}, {FINITE_CRIMES_SQL}
SELECT p.postcode, fc.persistent_id, fc.api_id, fc.category_name, fc.crime_date, fc.street_name,
       fc.latitude, fc.longitude, {haversine_sql('p.plat', 'p.plng', 'fc.latitude', 'fc.longitude')} AS distance_m
FROM probes p JOIN fc ON {haversine_sql('p.plat', 'p.plng', 'fc.latitude', 'fc.longitude')} <= 500"""

CRIMES_NEAR_POINT_SQL = f"""WITH {FINITE_CRIMES_SQL}
SELECT a.payload_id, fc.persistent_id, fc.api_id, fc.category, fc.street_name, fc.latitude, fc.longitude,
       {haversine_sql('a.query_lat', 'a.query_lng', 'fc.latitude', 'fc.longitude')} AS distance_m
FROM api_payloads a JOIN fc ON fc.crime_month = a.query_month
 AND {haversine_sql('a.query_lat', 'a.query_lng', 'fc.latitude', 'fc.longitude')} <= 1609.344
WHERE a.query_lat IS NOT NULL AND a.query_lng IS NOT NULL AND isfinite(a.query_lat) AND isfinite(a.query_lng)"""

GEOCODE_REQUESTS_SQL = f"""WITH {PROBES_SQL}
SELECT request_id, postcode, normalised, g_matched AS matched, g_lat AS latitude, g_lng AS longitude, found
FROM geo"""

UNRESOLVED_POSTCODES_SQL = f"""WITH {PROBES_SQL}
SELECT normalised, count(DISTINCT request_id) AS requests, min(requested_at) AS first_requested_at,
       max(requested_at) AS last_requested_at, bool_or(g_matched IS NOT NULL) AS in_gazetteer
FROM geo WHERE NOT found GROUP BY normalised"""


# ---- user-drawn areas ----------------------------------------------------------

def crimes_in_polygon_job(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """Default month: the newest well-formed source month of the stored table."""
    from ..operators.polygons import crimes_in_polygon
    crimes, areas = tables(spark, data_dir, "crimes", "custom_areas")
    if month is None:
        as_of = resolve_as_of(crimes, None)
        month = (as_of.replace(day=1) - dt.timedelta(days=1)).strftime("%Y-%m")
    return crimes_in_polygon(crimes, areas, month)


def area_category_breakdown_job(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    from ..operators.polygons import area_category_breakdown
    crimes, areas = tables(spark, data_dir, "crimes", "custom_areas")
    return area_category_breakdown(crimes, areas, resolve_as_of(crimes, as_of), months)


def invalid_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.polygons import invalid_areas
    return invalid_areas(tables(spark, data_dir, "custom_areas")[0])


WATCHLIST_COUNTS_SQL = f"""WITH {PROBES_SQL}, {FINITE_CRIMES_SQL}
SELECT p.postcode, fc.crime_month, count(*) AS total
FROM probes p JOIN fc ON {haversine_sql('p.plat', 'p.plng', 'fc.latitude', 'fc.longitude')} <= 500
GROUP BY p.postcode, fc.crime_month"""


def area_summary_documents_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return area_summary_documents(area_summary_job(spark, data_dir, as_of))


AREA_SUMMARY_SQL = f"""WITH {AS_OF_SQL}, {PROBES_SQL}, {FINITE_CRIMES_SQL},
r AS (
  SELECT request_id, upper(regexp_replace(postcode, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS postcode, found,
    CASE WHEN found THEN g_lat END AS latitude, CASE WHEN found THEN g_lng END AS longitude,
    CAST(coalesce(radius_m, 500) AS INTEGER) AS radius_metres, CAST(coalesce(months, 12) AS INTEGER) AS months_analysed
  FROM geo
),
m AS (
  SELECT r.request_id, fc.category_name, fc.crime_month
  FROM r JOIN fc ON r.found AND isfinite(r.latitude) AND isfinite(r.longitude)
    AND {haversine_sql('r.latitude', 'r.longitude', 'fc.latitude', 'fc.longitude')} <= r.radius_metres
    AND fc.crime_date >= (SELECT as_of FROM params) - to_months(r.months_analysed)
),
bc AS (
  SELECT request_id, sum(total) AS tot,
    list(struct_pack(category_name := category_name, total := total, recent := total)
         ORDER BY total DESC, category_name) AS by_category
  FROM (SELECT request_id, category_name, count(*) AS total FROM m GROUP BY request_id, category_name)
  GROUP BY request_id
),
mt AS (
  SELECT request_id, list(struct_pack(crime_month := crime_month, total := total) ORDER BY crime_month) AS monthly_trend
  FROM (SELECT request_id, crime_month, count(*) AS total FROM m GROUP BY request_id, crime_month)
  GROUP BY request_id
)
SELECT r.request_id, r.postcode, r.found, r.latitude, r.longitude, r.radius_metres, r.months_analysed,
  CAST(coalesce(bc.tot, 0) AS BIGINT) AS total_crimes, coalesce(bc.by_category, []) AS by_category,
  coalesce(mt.monthly_trend, []) AS monthly_trend
FROM r LEFT JOIN bc ON bc.request_id = r.request_id LEFT JOIN mt ON mt.request_id = r.request_id"""


_RINGS_SQL = r"""parts AS (
  SELECT area_id, list_transform(string_split(poly, ':'), lambda t: list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))) AS p
  FROM custom_areas
),
verts AS (
  SELECT area_id, list_transform(p, lambda q: {'lat': CAST(q[1] AS DOUBLE), 'lng': CAST(q[2] AS DOUBLE)}) AS v
  FROM parts
  WHERE list_bool_and(list_transform(p, lambda q: len(q) = 2
    AND regexp_matches(q[1], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND regexp_matches(q[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
    AND isfinite(TRY_CAST(q[1] AS DOUBLE)) AND isfinite(TRY_CAST(q[2] AS DOUBLE))))
),
rings AS (
  SELECT area_id, CASE WHEN len(v) > 1 AND v[len(v)] = v[1] THEN v[1:len(v) - 1] ELSE v END AS ring FROM verts
),
valid AS (SELECT area_id, ring, len(ring) AS n FROM rings WHERE len(ring) >= 3)"""

_INSIDE_SQL = """list_sum(list_transform(range(1, a.n + 1), lambda i: CASE WHEN
  ((a.ring[i].lat > c.latitude) <> (a.ring[(i % a.n) + 1].lat > c.latitude))
  AND (a.ring[i].lng + (c.latitude - a.ring[i].lat) * (a.ring[(i % a.n) + 1].lng - a.ring[i].lng)
       / (a.ring[(i % a.n) + 1].lat - a.ring[i].lat)) > c.longitude THEN 1 ELSE 0 END)) % 2 = 1"""

CRIMES_IN_POLYGON_SQL = f"""WITH {AS_OF_SQL}, {_RINGS_SQL},
c AS (
  SELECT * FROM crimes WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude)
    AND isfinite(longitude) AND crime_month = strftime((SELECT as_of FROM params) - INTERVAL 1 DAY, '%Y-%m')
)
SELECT a.area_id, c.persistent_id, c.api_id, c.category, c.street_name, c.latitude, c.longitude
FROM valid a JOIN c ON {_INSIDE_SQL}"""

AREA_CATEGORY_BREAKDOWN_SQL = f"""WITH {AS_OF_SQL}, {_RINGS_SQL},
c AS (
  SELECT * FROM crimes WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude)
    AND isfinite(longitude) AND crime_date >= (SELECT as_of FROM params) - INTERVAL 12 MONTH
)
SELECT a.area_id, c.category_name, count(*) AS total
FROM valid a JOIN c ON {_INSIDE_SQL}
GROUP BY a.area_id, c.category_name ORDER BY a.area_id, total DESC, c.category_name"""

INVALID_AREAS_SQL = f"""WITH {_RINGS_SQL}
SELECT a.area_id, a.poly,
  CASE WHEN a.poly IS NULL THEN 'empty' WHEN r.area_id IS NULL THEN 'bad_vertex' ELSE 'too_few_vertices' END AS invalid_reason
FROM custom_areas a LEFT JOIN rings r ON r.area_id = a.area_id
WHERE a.poly IS NULL OR r.area_id IS NULL OR len(r.ring) < 3"""
