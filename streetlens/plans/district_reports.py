"""District and time reports over the stored incident table.

All are aggregations with map-side partial aggregation, so a district or
street node holding a large share of the rows collapses to one partial row
per task before the shuffle. Windows run only over already aggregated rows
(districts x months), never over raw incidents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import EPOCH, in_trailing_window
from ..functions.numbers import ratio, round1, trend_label, yoy_pct
from ..schemas import SCORECARD_CATEGORIES
from .common import resolve_as_of, tables
from .sql_common import AS_OF_SQL, round1_sql


def trailing_months(crimes: DataFrame, as_of, months: int = 12, offset: int = 0) -> DataFrame:
    """Rows of the trailing window of ``months`` before as_of (no upper bound),
    or with ``offset`` k > 0 the window as_of-(n+k) <= date < as_of-k."""
    return crimes.where(in_trailing_window("crime_date", as_of, months, offset))


def district_month_counts(crimes: DataFrame) -> DataFrame:
    """Incidents per district, month text, date and category over the whole
    table; bad month text forms its own groups."""
    keys = ["postcode_district", "crime_month", "crime_date", "category", "category_name"]
    return (crimes.groupBy(*keys).agg(F.count(F.lit(1)).alias("crime_count"))
            .orderBy("postcode_district", F.col("crime_date").desc(), F.col("crime_count").desc(),
                     "category", "category_name", "crime_month"))


def district_scorecard(crimes: DataFrame, as_of) -> DataFrame:
    """Twelve-month score per district: total, fourteen category counts (other
    slugs count only in the total) and the monthly average (total / 12)."""
    counts = [F.count_if(F.col("category") == slug).alias(name) for name, slug in SCORECARD_CATEGORIES]
    agg = (crimes.where(in_trailing_window("crime_date", as_of, 12))
           .groupBy("postcode_district")
           .agg(F.count(F.lit(1)).alias("total_crimes_12m"), *counts))
    return (agg.withColumn("avg_crimes_per_month", round1(F.col("total_crimes_12m") / 12.0))
            .orderBy(F.col("total_crimes_12m").desc(), "postcode_district"))


def _yoy_counts(crimes: DataFrame, as_of, keys: list[str]) -> DataFrame:
    current = in_trailing_window("crime_date", as_of, 12)
    prior = in_trailing_window("crime_date", as_of, 12, 12)
    return (crimes.where(in_trailing_window("crime_date", as_of, 24))
            .groupBy(*keys)
            .agg(F.count_if(current).alias("crimes_current"), F.count_if(prior).alias("crimes_prior"))
            .where(F.col("crimes_current") > 0))


def district_yoy_trend(crimes: DataFrame, as_of) -> DataFrame:
    """Last twelve months against the twelve before, per district with current
    rows; the label applies to the rounded change."""
    agg = _yoy_counts(crimes, as_of, ["postcode_district"])
    pct = yoy_pct("crimes_current", "crimes_prior")
    return (agg.select("postcode_district", "crimes_current", "crimes_prior",
                       pct.alias("yoy_change_pct"), trend_label(pct).alias("trend"))
            .orderBy(F.col("yoy_change_pct").desc_nulls_last(), "postcode_district"))


def district_category_yoy(crimes: DataFrame, as_of) -> DataFrame:
    """Year-on-year change per district and category, with the category's share
    of the district's current count."""
    agg = _yoy_counts(crimes, as_of, ["postcode_district", "category"])
    pct = yoy_pct("crimes_current", "crimes_prior")
    district_total = F.sum("crimes_current").over(Window.partitionBy("postcode_district"))
    return agg.select("postcode_district", "category", "crimes_current", "crimes_prior",
                      pct.alias("yoy_change_pct"), trend_label(pct).alias("trend"),
                      ratio(F.col("crimes_current"), district_total).alias("share_current"))


def street_hotspots(crimes: DataFrame, as_of) -> DataFrame:
    """Street locations per district over the last twelve months with the latest
    date seen; a NULL longitude is kept and groups with other NULLs."""
    ok = (in_trailing_window("crime_date", as_of, 12) & F.col("street_name").isNotNull()
          & F.col("latitude").isNotNull())
    keys = ["postcode_district", "street_name", "latitude", "longitude"]
    return (crimes.where(ok).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("total_crimes"), F.max("crime_date").alias("last_seen"))
            .orderBy(F.col("total_crimes").desc(), *keys))


def district_rankings(crimes: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Districts ranked by trailing-window incidents (competition ranking), with
    their share of all windowed rows and the fraction of districts with fewer.

    The ranking window runs over one row per district, after aggregation.
    """
    agg = (crimes.where(in_trailing_window("crime_date", as_of, months))
           .groupBy("postcode_district").agg(F.count(F.lit(1)).alias("incidents")))
    everyone = Window.partitionBy()
    return agg.select(
        "postcode_district", "incidents",
        F.rank().over(Window.orderBy(F.col("incidents").desc())).cast("int").alias("rank"),
        ratio(F.col("incidents"), F.sum("incidents").over(everyone)).alias("share"),
        ratio(F.rank().over(Window.orderBy("incidents")) - 1, F.count(F.lit(1)).over(everyone)).alias("percentile"))


def _valid(crimes: DataFrame) -> DataFrame:
    return crimes.where(F.col("crime_date").isNotNull() & (F.col("crime_date") != F.lit(EPOCH)))


def _month_range(valid: DataFrame, from_month, to_month) -> tuple[dt.date, dt.date] | None:
    if from_month is None or to_month is None:
        row = valid.agg(F.min("crime_date").alias("lo"), F.max("crime_date").alias("hi")).collect()[0]
        if row["lo"] is None:
            return None
        from_month = from_month or row["lo"]
        to_month = to_month or row["hi"]
    as_date = lambda d: dt.date.fromisoformat(d) if isinstance(d, str) else d
    lo, hi = as_date(from_month), as_date(to_month)
    return lo.replace(day=1), hi.replace(day=1)


def _dense_monthly(valid: DataFrame, lo: dt.date, hi: dt.date, lead_months: int) -> DataFrame:
    """Monthly counts per district on a dense month spine from lo minus
    ``lead_months`` to hi (zeros included); districts are those with any valid
    row. The spine is generated per district, not joined."""
    start = F.add_months(F.lit(lo), -lead_months)
    districts = valid.select("postcode_district").distinct()
    spine = districts.select("postcode_district", F.explode(
        F.sequence(start, F.lit(hi), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    monthly = (valid.where((F.col("crime_date") >= start) & (F.col("crime_date") <= F.lit(hi)))
               .groupBy("postcode_district", F.col("crime_date").alias("month_start"))
               .agg(F.count(F.lit(1)).alias("monthly")))
    return (spine.join(monthly, ["postcode_district", "month_start"], "left")
            .withColumn("monthly", F.coalesce("monthly", F.lit(0)).cast("bigint")))


def district_score_history(crimes: DataFrame, from_month=None, to_month=None) -> DataFrame:
    """Per district and month: that month's incidents and the rolling
    twelve-month total (earlier rows count) with its monthly average."""
    valid = _valid(crimes)
    rng = _month_range(valid, from_month, to_month)
    schema = "postcode_district string, month_start date, monthly bigint, rolling_12m bigint, avg_per_month double"
    if rng is None:
        return crimes.sparkSession.createDataFrame([], schema)
    lo, hi = rng
    dense = _dense_monthly(valid, lo, hi, 11)
    w = Window.partitionBy("postcode_district").orderBy("month_start").rowsBetween(-11, 0)
    out = dense.withColumn("rolling_12m", F.sum("monthly").over(w).cast("bigint"))
    return (out.where(F.col("month_start") >= F.lit(lo))
            .withColumn("avg_per_month", round1(F.col("rolling_12m") / 12.0))
            .select("postcode_district", "month_start", "monthly", "rolling_12m", "avg_per_month"))


def monthly_spike_flags(crimes: DataFrame, from_month=None, to_month=None) -> DataFrame:
    """District-months whose count jumps above the previous twelve months:
    spike when incidents >= 10 and above mean + 3 population std devs."""
    valid = _valid(crimes)
    rng = _month_range(valid, from_month, to_month)
    schema = "postcode_district string, month_start date, incidents bigint, baseline double, spread double, spike boolean"
    if rng is None:
        return crimes.sparkSession.createDataFrame([], schema)
    lo, hi = rng
    dense = _dense_monthly(valid, lo, hi, 0)
    w = Window.partitionBy("postcode_district").orderBy("month_start").rowsBetween(-12, -1)
    out = (dense.withColumn("baseline", F.avg("monthly").over(w))
           .withColumn("spread", F.stddev_pop("monthly").over(w))
           .where(F.col("month_start") >= F.add_months(F.lit(lo), 12)))
    spike = (F.col("monthly") >= 10) & (F.col("monthly") > F.col("baseline") + 3 * F.col("spread"))
    return out.select("postcode_district", "month_start", F.col("monthly").alias("incidents"),
                      "baseline", "spread", spike.alias("spike"))


def grid_heatmap(crimes: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Incidents and distinct street names per grid cell and month text."""
    from ..operators.spatial import finite_points
    cells = finite_points(crimes).select(
        F.floor(F.col("latitude") / F.lit(float(cell_deg))).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(float(cell_deg))).cast("bigint").alias("cell_lng"),
        "crime_month", "street_name")
    return cells.groupBy("cell_lat", "cell_lng", "crime_month").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_distinct("street_name").alias("streets"))


# ---- jobs over a data folder -------------------------------------------------

def _crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir, "crimes")[0]


def trailing_months_job(spark: SparkSession, data_dir: str, as_of=None, months: int = 12, offset: int = 0) -> DataFrame:
    crimes = _crimes(spark, data_dir)
    return trailing_months(crimes, resolve_as_of(crimes, as_of), months, offset)


def district_month_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_month_counts(_crimes(spark, data_dir))


def district_scorecard_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    crimes = _crimes(spark, data_dir)
    return district_scorecard(crimes, resolve_as_of(crimes, as_of))


def district_yoy_trend_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    crimes = _crimes(spark, data_dir)
    return district_yoy_trend(crimes, resolve_as_of(crimes, as_of))


def district_category_yoy_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    crimes = _crimes(spark, data_dir)
    return district_category_yoy(crimes, resolve_as_of(crimes, as_of))


def street_hotspots_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    crimes = _crimes(spark, data_dir)
    return street_hotspots(crimes, resolve_as_of(crimes, as_of))


def district_rankings_job(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    crimes = _crimes(spark, data_dir)
    return district_rankings(crimes, resolve_as_of(crimes, as_of), months)


def district_score_history_job(spark: SparkSession, data_dir: str, from_month=None, to_month=None) -> DataFrame:
    return district_score_history(_crimes(spark, data_dir), from_month, to_month)


def monthly_spike_flags_job(spark: SparkSession, data_dir: str, from_month=None, to_month=None) -> DataFrame:
    return monthly_spike_flags(_crimes(spark, data_dir), from_month, to_month)


def grid_heatmap_job(spark: SparkSession, data_dir: str, cell_deg: float = 0.01) -> DataFrame:
    return grid_heatmap(_crimes(spark, data_dir), cell_deg)


# ---- reference SQL (DuckDB) ----------------------------------------------------

_CUT = "(SELECT as_of FROM params)"

TRAILING_MONTHS_SQL = f"""WITH {AS_OF_SQL}
SELECT * FROM crimes WHERE crime_date >= {_CUT} - INTERVAL 12 MONTH"""

DISTRICT_MONTH_COUNTS_SQL = """SELECT postcode_district, crime_month, crime_date, category, category_name,
  count(*) AS crime_count FROM crimes GROUP BY ALL
ORDER BY postcode_district, crime_date DESC, crime_count DESC, category, category_name, crime_month"""

DISTRICT_SCORECARD_SQL = f"""WITH {AS_OF_SQL}
SELECT postcode_district, count(*) AS total_crimes_12m,
""" + ",\n".join(f"  count(*) FILTER (WHERE category = '{slug}') AS {name}" for name, slug in SCORECARD_CATEGORIES) + f""",
  {round1_sql('count(*)::DOUBLE / 12.0')} AS avg_crimes_per_month
FROM crimes WHERE crime_date >= {_CUT} - INTERVAL 12 MONTH
GROUP BY postcode_district ORDER BY total_crimes_12m DESC, postcode_district"""

_YOY_SQL = f"""WITH {AS_OF_SQL},
c AS (
  SELECT {{keys}},
    count(*) FILTER (WHERE crime_date >= {_CUT} - INTERVAL 12 MONTH) AS crimes_current,
    count(*) FILTER (WHERE crime_date >= {_CUT} - INTERVAL 24 MONTH AND crime_date < {_CUT} - INTERVAL 12 MONTH) AS crimes_prior
  FROM crimes GROUP BY {{keys}}
),
p AS (
  SELECT *, CASE WHEN crimes_prior <> 0 THEN
    {round1_sql('(crimes_current::DOUBLE - crimes_prior::DOUBLE) / crimes_prior::DOUBLE * 100.0')} END AS yoy_change_pct
  FROM c WHERE crimes_current > 0
)"""

_TREND_SQL = "CASE WHEN yoy_change_pct > 10 THEN 'INCREASING' WHEN yoy_change_pct < -10 THEN 'DECREASING' ELSE 'STABLE' END"

DISTRICT_YOY_TREND_SQL = _YOY_SQL.replace("{keys}", "postcode_district") + f"""
SELECT postcode_district, crimes_current, crimes_prior, yoy_change_pct, {_TREND_SQL} AS trend
FROM p ORDER BY yoy_change_pct DESC NULLS LAST, postcode_district"""

DISTRICT_CATEGORY_YOY_SQL = _YOY_SQL.replace("{keys}", "postcode_district, category") + f"""
SELECT postcode_district, category, crimes_current, crimes_prior, yoy_change_pct, {_TREND_SQL} AS trend,
  crimes_current::DOUBLE / sum(crimes_current) OVER (PARTITION BY postcode_district)::DOUBLE AS share_current
FROM p"""

STREET_HOTSPOTS_SQL = f"""WITH {AS_OF_SQL}
SELECT postcode_district, street_name, latitude, longitude, count(*) AS total_crimes, max(crime_date) AS last_seen
FROM crimes WHERE crime_date >= {_CUT} - INTERVAL 12 MONTH AND street_name IS NOT NULL AND latitude IS NOT NULL
GROUP BY ALL ORDER BY total_crimes DESC, postcode_district, street_name, latitude, longitude"""

DISTRICT_RANKINGS_SQL = f"""WITH {AS_OF_SQL},
a AS (SELECT postcode_district, count(*) AS incidents FROM crimes
      WHERE crime_date >= {_CUT} - INTERVAL 12 MONTH GROUP BY 1)
SELECT postcode_district, incidents, CAST(rank() OVER (ORDER BY incidents DESC) AS INTEGER) AS rank,
  incidents::DOUBLE / sum(incidents) OVER ()::DOUBLE AS share,
  (rank() OVER (ORDER BY incidents) - 1)::DOUBLE / count(*) OVER ()::DOUBLE AS percentile
FROM a"""

_HISTORY_BASE_SQL = """v AS (SELECT * FROM crimes WHERE crime_date IS NOT NULL AND crime_date <> DATE '1970-01-01'),
rng AS (SELECT min(crime_date) AS lo, max(crime_date) AS hi FROM v),
spine AS (
  SELECT d.postcode_district, CAST(m.generate_series AS DATE) AS month_start
  FROM (SELECT DISTINCT postcode_district FROM v) d,
       (SELECT * FROM generate_series((SELECT lo FROM rng)::TIMESTAMP, (SELECT hi FROM rng)::TIMESTAMP, INTERVAL 1 MONTH)) m
),
monthly AS (
  SELECT s.postcode_district, s.month_start, count(v.crime_date) AS monthly
  FROM spine s LEFT JOIN v ON v.postcode_district = s.postcode_district AND v.crime_date = s.month_start
  GROUP BY ALL
)"""

DISTRICT_SCORE_HISTORY_SQL = f"""WITH {_HISTORY_BASE_SQL},
r AS (
  SELECT m.postcode_district, m.month_start, m.monthly,
    (SELECT count(*) FROM v WHERE v.postcode_district = m.postcode_district
       AND v.crime_date BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start) AS rolling_12m
  FROM monthly m
)
SELECT postcode_district, month_start, CAST(monthly AS BIGINT) AS monthly, CAST(rolling_12m AS BIGINT) AS rolling_12m,
  {round1_sql('rolling_12m::DOUBLE / 12.0')} AS avg_per_month FROM r"""

MONTHLY_SPIKE_FLAGS_SQL = f"""WITH {_HISTORY_BASE_SQL},
w AS (
  SELECT postcode_district, month_start, monthly,
    avg(monthly) OVER (PARTITION BY postcode_district ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS baseline,
    stddev_pop(monthly) OVER (PARTITION BY postcode_district ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS spread
  FROM monthly
)
SELECT postcode_district, month_start, CAST(monthly AS BIGINT) AS incidents, baseline, spread,
  (monthly >= 10 AND monthly > baseline + 3 * spread) AS spike
FROM w WHERE month_start >= (SELECT lo FROM rng) + INTERVAL 12 MONTH"""

GRID_HEATMAP_SQL = """SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lng,
  crime_month, count(*) AS incidents, count(DISTINCT street_name) AS streets
FROM crimes WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
GROUP BY ALL"""
