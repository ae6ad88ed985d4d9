"""Reports over the whole region: both feeds as one table, every postcode ranked,
changed outcomes and months without incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import EPOCH, in_trailing_window, is_strict_month
from ..functions.numbers import is_finite, ratio
from ..functions.text import humanise
from ..operators.dedupe import latest_per_key
from ..operators.geocode import probes_from_requests
from ..operators.spatial import finite_points, probes_renamed, within_radius
from ..schemas import BULK_ENDPOINT_PREFIX, CRIMES_COLUMNS
from ..session import cut_lineage
from .area_reports import DEFAULT_MONTHS, DEFAULT_RADIUS_M, node_counts
from .common import resolve_as_of, tables
from .sql_common import AS_OF_SQL, PROBES_SQL, haversine_sql

# Category slugs of the bulk files and what the query feed calls the same category.
QUERY_FEED_SLUGS = {
    "violence-and-sexual-offences": "violent-crime",
    "criminal-damage-and-arson": "criminal-damage-arson",
    "possession-of-weapons": "weapons",
}
PLACE_KEY = ["crime_date", "latitude", "longitude", "category"]


def unify_feeds(crimes: DataFrame) -> DataFrame:
    """One table of both feeds with the query feed's category labels, each incident once.

    Of an incident's query rows (same persistent_id, or same api_id without one) the latest
    loaded stays. Both feeds report the same incidents, so each query row cancels one bulk
    row of the same date, place and category, the smallest first. Rows without a date or
    place cancel nothing and are never cancelled.

    Equal bulk rows are counted before the shuffle, so a busy street node becomes a few rows
    per task. The rows left of each count are spelled out again at the end.
    """
    slug = F.coalesce(F.create_map(*[F.lit(x) for pair in QUERY_FEED_SLUGS.items() for x in pair])[F.col("category")],
                      F.col("category"))
    rows = crimes.select(*CRIMES_COLUMNS).withColumn("category", slug).withColumn("category_name", humanise("category"))
    bulk = F.coalesce(F.col("source_endpoint").startswith(BULK_ENDPOINT_PREFIX), F.lit(False))
    placed = F.coalesce((F.col("crime_date") != F.lit(EPOCH)) & is_finite("latitude") & is_finite("longitude"), F.lit(False))

    query = rows.where(~bulk)
    named, numbered = F.col("persistent_id").isNotNull(), F.col("api_id").isNotNull()
    latest = (latest_per_key(query.where(named), ["persistent_id"])
              .unionByName(latest_per_key(query.where(~named & numbered), ["api_id"]))
              .unionByName(query.where(~named & ~numbered)))

    cancelling = latest.where(placed).groupBy(*PLACE_KEY).agg(F.count(F.lit(1)).alias("_cancelled"))
    counted = rows.where(bulk & placed).groupBy(*CRIMES_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    smaller = (Window.partitionBy(*PLACE_KEY).orderBy(*[F.asc_nulls_first(c) for c in CRIMES_COLUMNS])
               .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("_copies").over(smaller), F.lit(0))
    gone = F.greatest(F.least(F.col("_cancelled") - F.col("_before"), F.col("_copies")), F.lit(0))
    matched = counted.join(cancelling, PLACE_KEY).withColumn("_before", before).withColumn("_left", F.col("_copies") - gone)
    alone = counted.join(cancelling, PLACE_KEY, "left_anti").withColumn("_left", F.col("_copies"))
    left = (matched.select(*CRIMES_COLUMNS, "_left").unionByName(alone.select(*CRIMES_COLUMNS, "_left")).where("_left > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_left")))))
    return latest.unionByName(left.select(*CRIMES_COLUMNS)).unionByName(rows.where(bulk & ~placed))


def postcode_incidents(crimes: DataFrame, gazetteer: DataFrame, as_of, radius_m: float = DEFAULT_RADIUS_M,
                       months: int = DEFAULT_MONTHS) -> DataFrame:
    """Every located postcode with its coordinates, district and nearby incidents, 0 when there are none."""
    postcodes = finite_points(gazetteer).withColumn("district", F.substring_index("postcode", " ", 1))
    places = postcodes.select(F.col("latitude").alias("probe_lat"), F.col("longitude").alias("probe_lng")).distinct()
    nodes = node_counts(crimes, [], in_trailing_window("crime_date", as_of, months))
    near = (within_radius(nodes, places, radius_m).groupBy("probe_lat", "probe_lng").agg(F.sum("cnt").alias("incidents"))
            .withColumnsRenamed({"probe_lat": "latitude", "probe_lng": "longitude"}))
    return (postcodes.join(near, ["latitude", "longitude"], "left")
              .select("postcode", "latitude", "longitude", "district", F.coalesce("incidents", F.lit(0)).alias("incidents")))


def safer_nearby_postcodes(crimes: DataFrame, requests: DataFrame, gazetteer: DataFrame, as_of, radius_m: float = DEFAULT_RADIUS_M,
                           months: int = DEFAULT_MONTHS, search_m: float = 2000.0, first: int = 10) -> DataFrame:
    """For each requested postcode, the ``first`` postcodes within ``search_m`` that have fewer incidents nearby."""
    scored = cut_lineage(postcode_incidents(crimes, gazetteer, as_of, radius_m, months).drop("district"))
    asked = probes_from_requests(requests, gazetteer).join(scored.select("postcode", "incidents"), "postcode")
    others = scored.withColumnsRenamed({"postcode": "alternative", "incidents": "alternative_incidents"})
    safer = within_radius(others, probes_renamed(asked), search_m).where(F.col("alternative_incidents") < F.col("incidents"))
    place = F.row_number().over(Window.partitionBy("postcode").orderBy("alternative_incidents", "distance_m", "alternative"))
    return (safer.withColumn("rank", place).where(F.col("rank") <= first)
            .select("postcode", "incidents", "rank", "alternative", "alternative_incidents", "distance_m"))


def postcode_safety_ranking(crimes: DataFrame, gazetteer: DataFrame, as_of, radius_m: float = DEFAULT_RADIUS_M,
                            months: int = DEFAULT_MONTHS) -> DataFrame:
    """Every located postcode with its nearby incidents and how it compares with all others.

    Places are ranked through the number of postcodes per incident count: that table is
    small, and running sums over it say how many postcodes have fewer or more, so no task
    sorts all postcodes.
    """
    scored = postcode_incidents(crimes, gazetteer, as_of, radius_m, months).select("postcode", "district", "incidents")
    per_count = scored.groupBy("district", "incidents").agg(F.count(F.lit(1)).alias("n"))

    def compared(counts: DataFrame, keys: list[str], fewer: str, safer: str) -> DataFrame:
        upward = Window.partitionBy(*keys).orderBy("incidents")
        total = F.sum("n").over(Window.partitionBy(*keys))
        upto = F.sum("n").over(upward)
        return counts.select(*keys, "incidents", (upto - F.col("n")).alias(fewer), ratio(total - upto, total).alias(safer))

    region = compared(per_count.groupBy("incidents").agg(F.sum("n").alias("n")), [], "fewer", "safer_than")
    district = compared(per_count, ["district"], "fewer_here", "safer_than_district").drop("fewer_here")
    return (scored.join(region, "incidents").join(district, ["district", "incidents"])
            .select("postcode", "district", "incidents", (F.col("fewer") + 1).cast("int").alias("rank"),
                    "safer_than", "safer_than_district"))


def outcome_revisions(crimes: DataFrame) -> DataFrame:
    """Loads of an identified incident whose outcome differs from that of its load before.

    Of several rows of one load the greatest counts. NULL is an outcome of its own, so
    gaining or losing an outcome is a change; a new date alone is none.
    """
    loads = (crimes.where(F.col("persistent_id").isNotNull()).groupBy("persistent_id", "scraped_at")
             .agg(F.max(F.struct(*CRIMES_COLUMNS)).alias("row"))
             .select("persistent_id", "scraped_at", F.col("row.outcome_category").alias("new_outcome"),
                     F.col("row.outcome_date").alias("new_outcome_date")))
    earlier = Window.partitionBy("persistent_id").orderBy("scraped_at")
    before = F.lag(F.struct("scraped_at", "new_outcome", "new_outcome_date")).over(earlier)
    return (loads.withColumn("before", before)
            .where(F.col("before").isNotNull() & ~F.col("new_outcome").eqNullSafe(F.col("before.new_outcome")))
            .select("persistent_id", F.col("scraped_at").alias("loaded_at"), F.col("before.scraped_at").alias("previous_loaded_at"),
                    F.col("before.new_outcome").alias("old_outcome"), "new_outcome",
                    F.col("before.new_outcome_date").alias("old_outcome_date"), "new_outcome_date"))


def district_month_gaps(crimes: DataFrame) -> DataFrame:
    """Months of the loaded range without any incident of a district, with the unbroken run each belongs to.

    Everything after the first aggregation is one row per district and month.
    """
    loaded = crimes.where(is_strict_month("source_month")).agg(F.min("source_month").alias("lo"), F.max("source_month").alias("hi")).first()
    if loaded["lo"] is None:
        return crimes.sparkSession.createDataFrame(
            [], "postcode_district string, month_start date, gap_start date, gap_months int")
    low, high = (F.to_date(F.lit(f"{loaded[end]}-01")) for end in ("lo", "hi"))
    inside = F.when(F.col("crime_date").between(low, high) & (F.dayofmonth("crime_date") == 1), F.col("crime_date"))
    seen = crimes.groupBy("postcode_district").agg(F.collect_set(inside).alias("seen"))
    gaps = seen.select("postcode_district", F.explode(F.array_except(
        F.sequence(low, high, F.expr("INTERVAL 1 MONTH")), "seen")).alias("month_start"))
    place = F.row_number().over(Window.partitionBy("postcode_district").orderBy("month_start"))
    run = Window.partitionBy("postcode_district", "run")
    return (gaps.withColumn("run", F.add_months("month_start", -place))
            .select("postcode_district", "month_start", F.min("month_start").over(run).alias("gap_start"),
                    F.count(F.lit(1)).over(run).cast("int").alias("gap_months")))


# ---- jobs over a data folder -------------------------------------------------

def unify_feeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unify_feeds(*tables(spark, data_dir, "crimes"))


def postcode_safety_ranking_job(spark: SparkSession, data_dir: str, as_of=None, radius_m: float = DEFAULT_RADIUS_M,
                                months: int = DEFAULT_MONTHS) -> DataFrame:
    crimes, gazetteer = tables(spark, data_dir, "crimes", "gazetteer")
    return postcode_safety_ranking(crimes, gazetteer, resolve_as_of(crimes, as_of), radius_m, months)


def safer_nearby_postcodes_job(spark: SparkSession, data_dir: str, as_of=None, radius_m: float = DEFAULT_RADIUS_M,
                               months: int = DEFAULT_MONTHS, search_m: float = 2000.0, first: int = 10) -> DataFrame:
    crimes, requests, gazetteer = tables(spark, data_dir, "crimes", "postcode_requests", "gazetteer")
    return safer_nearby_postcodes(crimes, requests, gazetteer, resolve_as_of(crimes, as_of), radius_m, months, search_m, first)


def outcome_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_revisions(*tables(spark, data_dir, "crimes"))


def district_month_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_month_gaps(*tables(spark, data_dir, "crimes"))


# ---- reference SQL (DuckDB) ----------------------------------------------------

_ALL = ", ".join(CRIMES_COLUMNS)
_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in CRIMES_COLUMNS)
_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in CRIMES_COLUMNS)

UNIFY_FEEDS_SQL = f"""WITH relabelled AS (
  SELECT * REPLACE (CASE category WHEN 'violence-and-sexual-offences' THEN 'violent-crime'
    WHEN 'criminal-damage-and-arson' THEN 'criminal-damage-arson' WHEN 'possession-of-weapons' THEN 'weapons'
    ELSE category END AS category) FROM crimes
),
rows AS (
  SELECT * REPLACE (array_to_string(list_transform(list_filter(string_split(category, '-'), lambda w: w <> ''),
    lambda w: upper(w[1]) || w[2:]), ' ') AS category_name),
    coalesce(starts_with(source_endpoint, 'bulk-csv-archive/'), false) AS bulk,
    coalesce(crime_date <> DATE '1970-01-01' AND isfinite(latitude) AND isfinite(longitude), false) AS placed
  FROM relabelled
),
query AS (
  SELECT *, row_number() OVER (PARTITION BY persistent_id, CASE WHEN persistent_id IS NULL THEN api_id END
    ORDER BY scraped_at DESC NULLS LAST, {_DESC}) AS latest FROM rows WHERE NOT bulk
),
kept AS (
  SELECT * FROM query WHERE latest = 1 OR (persistent_id IS NULL AND api_id IS NULL)
),
cancelling AS (
  SELECT crime_date, latitude, longitude, category, count(*) AS n FROM kept WHERE placed GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY crime_date, latitude, longitude, category ORDER BY {_ASC}) AS place
  FROM rows WHERE bulk AND placed
)
SELECT {_ALL} FROM kept
UNION ALL SELECT {_ALL} FROM rows WHERE bulk AND NOT placed
UNION ALL SELECT {', '.join('r.' + c for c in CRIMES_COLUMNS)} FROM ranked r
  LEFT JOIN cancelling c USING (crime_date, latitude, longitude, category) WHERE place > coalesce(n, 0)"""

POSTCODE_SAFETY_RANKING_SQL = f"""WITH {AS_OF_SQL},
located AS (
  SELECT postcode, string_split(postcode, ' ')[1] AS district, latitude, longitude FROM gazetteer
  WHERE isfinite(latitude) AND isfinite(longitude)
),
nodes AS (
  SELECT latitude, longitude, count(*) AS n FROM crimes
  WHERE isfinite(latitude) AND isfinite(longitude) AND crime_date >= (SELECT as_of FROM params) - INTERVAL 12 MONTH GROUP BY ALL
),
scored AS (
  SELECT p.postcode, p.district, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS incidents FROM located p
  LEFT JOIN nodes n ON abs(n.latitude - p.latitude) < 0.01 AND {haversine_sql('p.latitude', 'p.longitude', 'n.latitude', 'n.longitude')} <= 500
  GROUP BY ALL
)
SELECT *, CAST(rank() OVER (ORDER BY incidents) AS INTEGER) AS rank,
  (rank() OVER (ORDER BY incidents DESC) - 1) / count(*) OVER () AS safer_than,
  (rank() OVER (PARTITION BY district ORDER BY incidents DESC) - 1) / count(*) OVER (PARTITION BY district) AS safer_than_district
FROM scored"""

SAFER_NEARBY_POSTCODES_SQL = f"""WITH {PROBES_SQL},
scored AS ({POSTCODE_SAFETY_RANKING_SQL}),
pairs AS (
  SELECT p.postcode, mine.incidents, o.postcode AS alternative, o.incidents AS alternative_incidents,
    {haversine_sql('p.plat', 'p.plng', 'g.latitude', 'g.longitude')} AS distance_m
  FROM probes p JOIN scored mine USING (postcode) JOIN scored o ON o.incidents < mine.incidents
    JOIN gazetteer g ON g.postcode = o.postcode AND abs(g.latitude - p.plat) < 0.03
)
SELECT postcode, incidents, CAST(place AS INTEGER) AS rank, alternative, alternative_incidents, distance_m FROM (
  SELECT *, row_number() OVER (PARTITION BY postcode ORDER BY alternative_incidents, distance_m, alternative) AS place
  FROM pairs WHERE distance_m <= 2000) WHERE place <= 10"""

OUTCOME_REVISIONS_SQL = f"""WITH loads AS (
  SELECT *, row_number() OVER (PARTITION BY persistent_id, scraped_at ORDER BY {_DESC}) AS place
  FROM crimes WHERE persistent_id IS NOT NULL
),
pairs AS (
  SELECT persistent_id, scraped_at AS loaded_at, lag(scraped_at) OVER w AS previous_loaded_at,
    lag(outcome_category) OVER w AS old_outcome, outcome_category AS new_outcome,
    lag(outcome_date) OVER w AS old_outcome_date, outcome_date AS new_outcome_date, row_number() OVER w AS load
  FROM loads WHERE place = 1 WINDOW w AS (PARTITION BY persistent_id ORDER BY scraped_at)
)
SELECT * EXCLUDE (load) FROM pairs WHERE load > 1 AND old_outcome IS DISTINCT FROM new_outcome"""

DISTRICT_MONTH_GAPS_SQL = """WITH loaded AS (
  SELECT min(source_month) AS lo, max(source_month) AS hi FROM crimes
  WHERE regexp_full_match(source_month, '[0-9]{4}-(0[1-9]|1[0-2])')
),
months AS (
  SELECT CAST(unnest(generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM loaded
),
gaps AS (
  SELECT d.postcode_district, m.month_start FROM (SELECT DISTINCT postcode_district FROM crimes) d, months m
  WHERE NOT EXISTS (SELECT 1 FROM crimes c WHERE c.postcode_district = d.postcode_district AND c.crime_date = m.month_start)
),
runs AS (
  SELECT *, month_start - to_months(CAST(row_number() OVER (PARTITION BY postcode_district ORDER BY month_start) AS INTEGER)) AS run
  FROM gaps
)
SELECT postcode_district, month_start, min(month_start) OVER w AS gap_start, CAST(count(*) OVER w AS INTEGER) AS gap_months
FROM runs WINDOW w AS (PARTITION BY postcode_district, run)"""
