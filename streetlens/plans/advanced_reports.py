"""Reports built on the heavier operators: nearest-postcode districts, hotspot
clusters, one-pass sketches and a per-district forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import in_trailing_window
from ..operators.clusters import connected_components
from ..operators.nearest import assign_nearest_district
from ..operators.sketches import approx_distinct, heavy_hitters, sample_shares
from ..operators.spatial import finite_points, within_radius
from .common import resolve_as_of, tables
from .district_reports import _dense_monthly, _month_range, _valid

LOCATION = ["street_name", "latitude", "longitude"]


def hotspot_clusters(crimes: DataFrame, as_of, min_incidents: int = 20, link_m: float = 250.0) -> DataFrame:
    """Busy nodes (at least ``min_incidents`` windowed rows) chained into
    clusters of nodes within ``link_m`` of each other; per node its cluster's
    busiest node, node count and incident sum."""
    nodes = (finite_points(crimes).where(in_trailing_window("crime_date", as_of, 12))
             .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("incidents"))
             .where(F.col("incidents") >= min_incidents))
    probes = nodes.select(F.col("latitude").alias("probe_lat"), F.col("longitude").alias("probe_lng"))
    links = within_radius(nodes.select("latitude", "longitude"), probes, link_m)
    # a node's id is the exact text of its two coordinates (doubles print in
    # their shortest round-trip form, so distinct nodes get distinct ids)
    node_id = lambda lat, lng: F.concat_ws(",", F.col(lat).cast("string"), F.col(lng).cast("string"))
    edges = links.select(node_id("probe_lat", "probe_lng").alias("src"), node_id("latitude", "longitude").alias("dst"))
    comps = connected_components(nodes.select(node_id("latitude", "longitude").alias("id")), edges)
    n = nodes.withColumn("id", node_id("latitude", "longitude")).join(comps, "id")
    per = n.groupBy("component").agg(
        F.min(F.struct((-F.col("incidents")).alias("k"), "latitude", "longitude")).alias("top"),
        F.count(F.lit(1)).alias("cluster_nodes"), F.sum("incidents").alias("cluster_incidents"))
    return n.join(per, "component").select(
        "latitude", "longitude", "incidents", F.col("top.latitude").alias("cluster_lat"),
        F.col("top.longitude").alias("cluster_lng"), "cluster_nodes", "cluster_incidents")


def approx_distinct_streets(crimes: DataFrame) -> DataFrame:
    """Estimated distinct street locations per district and month text."""
    est = approx_distinct(crimes, ["postcode_district", "crime_month"], LOCATION)
    return est.withColumnRenamed("est", "est_locations")


def approx_top_streets(crimes: DataFrame, phi: float = 0.001) -> DataFrame:
    """Street locations with at least a ``phi`` share of all rows, with
    approximate counts, from one pass of per-task summaries."""
    return heavy_hitters(crimes, LOCATION, phi).select(*LOCATION, F.col("est_count").cast("bigint"))


def sampled_category_shares(crimes: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Category shares estimated from a uniform random sample."""
    return sample_shares(crimes, "category", fraction, seed)


def district_crime_forecast(crimes: DataFrame, horizon: int = 3, history_months: int = 24,
                            from_month=None, to_month=None) -> DataFrame:
    """Next ``horizon`` months per district from a least-squares trend over the
    last ``history_months`` monthly counts (zeros included), with a 95%
    prediction interval floored at zero. All sums are aggregates; nothing is
    fitted on the driver."""
    valid = _valid(crimes)
    rng = _month_range(valid, from_month, to_month)
    schema = ("postcode_district string, month_start date, forecast double, lower double, upper double, "
              "history_months bigint")
    if rng is None:
        return crimes.sparkSession.createDataFrame([], schema)
    lo, hi = rng
    dense = _dense_monthly(valid, lo, hi, 0)
    t = F.months_between(F.col("month_start"), F.lit(hi)).cast("double")
    hist = dense.withColumn("t", t).where(F.col("t") > -history_months)
    fit = hist.groupBy("postcode_district").agg(
        F.count(F.lit(1)).alias("n"), F.avg("t").alias("tm"), F.avg("monthly").alias("ym"),
        F.expr("regr_slope(monthly, t)").alias("b"), F.expr("regr_intercept(monthly, t)").alias("a"),
        F.expr("regr_sxx(monthly, t)").alias("sxx"))
    resid = hist.join(fit, "postcode_district").groupBy("postcode_district").agg(
        F.sum(F.pow(F.col("monthly") - (F.coalesce("a", "ym") + F.coalesce("b", F.lit(0.0)) * F.col("t")), 2))
        .alias("sse"))
    model = fit.join(resid, "postcode_district")
    steps = model.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    a, b = F.coalesce(F.col("a"), F.col("ym")), F.coalesce(F.col("b"), F.lit(0.0))
    yhat = a + b * F.col("h")
    s = F.sqrt(F.col("sse") / F.greatest(F.col("n") - 2, F.lit(1)))
    spread = 1.96 * s * F.sqrt(1 + 1 / F.col("n") + F.pow(F.col("h") - F.col("tm"), 2) / F.greatest(F.col("sxx"), F.lit(1e-9)))
    return steps.select(
        "postcode_district", F.add_months(F.lit(hi), F.col("h")).alias("month_start"),
        F.greatest(yhat, F.lit(0.0)).alias("forecast"),
        F.greatest(yhat - spread, F.lit(0.0)).alias("lower"), (yhat + spread).alias("upper"),
        F.col("n").alias("history_months"))


# ---- jobs over a data folder -------------------------------------------------

def assign_nearest_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    crimes, gazetteer = tables(spark, data_dir, "crimes", "gazetteer")
    return assign_nearest_district(crimes, gazetteer)


def hotspot_clusters_job(spark: SparkSession, data_dir: str, as_of=None, min_incidents: int = 20,
                         link_m: float = 250.0) -> DataFrame:
    crimes = tables(spark, data_dir, "crimes")[0]
    return hotspot_clusters(crimes, resolve_as_of(crimes, as_of), min_incidents, link_m)


def approx_distinct_streets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_streets(tables(spark, data_dir, "crimes")[0])


def approx_top_streets_job(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    return approx_top_streets(tables(spark, data_dir, "crimes")[0], phi)


def sampled_category_shares_job(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return sampled_category_shares(tables(spark, data_dir, "crimes")[0], fraction, seed)


def district_crime_forecast_job(spark: SparkSession, data_dir: str, horizon: int = 3, history_months: int = 24,
                                as_of=None) -> DataFrame:
    """History ends with the month before as_of (by default the newest loaded
    month), so mistyped future months do not stretch it."""
    crimes = tables(spark, data_dir, "crimes")[0]
    as_of = resolve_as_of(crimes, as_of)
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    last = (as_of.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    first = (last.replace(day=1) - dt.timedelta(days=31 * (history_months - 1))).replace(day=1)
    return district_crime_forecast(crimes, horizon, history_months, first, last)


# ---- reference SQL (DuckDB) ----------------------------------------------------

def _nearest_sql() -> str:
    from .sql_common import haversine_sql
    return f"""WITH g AS (
  SELECT postcode, latitude AS glat, longitude AS glng FROM gazetteer
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
),
n AS (
  SELECT DISTINCT latitude, longitude FROM crimes
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
),
d AS (
  SELECT n.latitude, n.longitude, g.postcode, {haversine_sql('n.latitude', 'n.longitude', 'g.glat', 'g.glng')} AS dist
  FROM n, g
),
best AS (
  SELECT latitude, longitude, postcode AS nearest_postcode, dist AS distance_m FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY dist, postcode) AS r FROM d) WHERE r = 1
)
SELECT c.persistent_id, c.api_id, c.category, c.category_name, c.crime_month, c.crime_date,
  CASE WHEN b.nearest_postcode IS NOT NULL THEN split_part(b.nearest_postcode, ' ', 1) ELSE c.postcode_district END
    AS postcode_district,
  c.street_name, c.street_id, c.latitude, c.longitude, c.location_type, c.outcome_category, c.outcome_date,
  c.scraped_at, c.source_endpoint, c.source_month, b.nearest_postcode, b.distance_m
FROM crimes c LEFT JOIN best b ON b.latitude = c.latitude AND b.longitude = c.longitude"""


ASSIGN_NEAREST_DISTRICT_SQL = _nearest_sql()


def _clusters_sql() -> str:
    from .sql_common import AS_OF_SQL, haversine_sql
    return f"""WITH RECURSIVE {AS_OF_SQL},
nodes AS (
  SELECT latitude, longitude, count(*) AS incidents FROM crimes
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
    AND crime_date >= (SELECT as_of FROM params) - INTERVAL 12 MONTH
  GROUP BY latitude, longitude HAVING count(*) >= 20
),
ids AS (SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS id FROM nodes),
edges AS (
  SELECT a.id AS src, b.id AS dst FROM ids a JOIN ids b
    ON {haversine_sql('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} <= 250
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
comp AS (SELECT src AS id, min(dst) AS component FROM reach GROUP BY src),
n AS (SELECT ids.*, comp.component FROM ids JOIN comp ON comp.id = ids.id),
top AS (
  SELECT component, latitude AS cluster_lat, longitude AS cluster_lng FROM (
    SELECT *, row_number() OVER (PARTITION BY component ORDER BY incidents DESC, latitude, longitude) AS r FROM n)
  WHERE r = 1
),
agg AS (SELECT component, count(*) AS cluster_nodes, sum(incidents)::BIGINT AS cluster_incidents FROM n GROUP BY component)
SELECT n.latitude, n.longitude, n.incidents, top.cluster_lat, top.cluster_lng, agg.cluster_nodes, agg.cluster_incidents
FROM n JOIN top ON top.component = n.component JOIN agg ON agg.component = n.component"""


HOTSPOT_CLUSTERS_SQL = _clusters_sql()
