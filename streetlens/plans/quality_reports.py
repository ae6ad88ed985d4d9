"""Data-quality and outcome reports over the stored incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import in_trailing_window, is_strict_month, month_number
from ..functions.numbers import ratio
from ..schemas import BULK_ENDPOINT_PREFIX, CRIMES_COLUMNS, SCORECARD_CATEGORIES
from .common import resolve_as_of, tables
from .sql_common import AS_OF_SQL

LISTED_SLUGS = [slug for _, slug in SCORECARD_CATEGORIES]


def outcome_breakdown(crimes: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Share of each outcome (NULL is its own group) within each category over
    the trailing window."""
    agg = (crimes.where(in_trailing_window("crime_date", as_of, months))
           .groupBy("category", "outcome_category").agg(F.count(F.lit(1)).alias("incidents")))
    per_cat = F.sum("incidents").over(Window.partitionBy("category"))
    return agg.withColumn("share", ratio(F.col("incidents"), per_cat))


def outcome_lag_stats(crimes: DataFrame) -> DataFrame:
    """Months from incident to latest outcome per category: count, min, max,
    mean and lower median. Built from counts per (category, lag), so memory
    does not depend on how many rows a category has."""
    lag = (month_number("outcome_date") - month_number("crime_month")).alias("lag")
    counted = crimes.where(is_strict_month("crime_month") & is_strict_month("outcome_date"))
    per_lag = counted.groupBy("category", lag).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("category").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    with_cum = (per_lag.withColumn("cum", F.sum("n").over(w))
                .withColumn("total", F.sum("n").over(Window.partitionBy("category"))))
    return with_cum.groupBy("category").agg(
        F.first("total").alias("incidents"),
        F.min("lag").cast("int").alias("min_lag"),
        F.max("lag").cast("int").alias("max_lag"),
        (F.sum(F.col("lag") * F.col("n")) / F.first("total")).cast("double").alias("mean_lag"),
        F.min(F.when(F.col("cum") * 2 >= F.col("total"), F.col("lag"))).cast("int").alias("median_lag"))


def late_reported_incidents(crimes: DataFrame) -> DataFrame:
    """Per loaded month: rows, rows of earlier months and the greatest lag,
    rows with bad month text and rows of later months."""
    src, crm = month_number("source_month"), month_number("crime_month")
    late = crm < src
    return crimes.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, src - crm)).cast("int").alias("max_lag_months"),
        F.count_if(~is_strict_month("crime_month")).alias("bad_month"),
        F.count_if(crm > src).alias("future"))


def unlisted_categories(crimes: DataFrame) -> DataFrame:
    """Category labels the district scorecard cannot place, with volumes, date
    range and the distinct lineage labels (bulk months folded to the prefix)."""
    endpoint = F.when(F.col("source_endpoint").startswith(BULK_ENDPOINT_PREFIX), F.lit(BULK_ENDPOINT_PREFIX)) \
        .otherwise(F.col("source_endpoint"))
    return (crimes.where(~F.col("category").isin(LISTED_SLUGS))
            .groupBy("category", "category_name")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("crime_date").alias("first_month"),
                 F.max("crime_date").alias("last_month"),
                 F.array_sort(F.collect_set(endpoint)).alias("endpoints")))


def duplicate_incident_report(crimes: DataFrame) -> DataFrame:
    """Per loaded month: rows, distinct whole rows, exact copies, identified
    incidents and those loaded more than once (two or more scraped_at)."""
    copies = (crimes.groupBy(*CRIMES_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("source_month").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    ids = (crimes.where(F.col("persistent_id").isNotNull())
           .groupBy("source_month", "persistent_id").agg(F.count_distinct("scraped_at").alias("loads"))
           .groupBy("source_month").agg(F.count_if(F.col("loads") >= 2).alias("reloaded_ids"),
                                        F.count(F.lit(1)).alias("identified")))
    out = copies.join(ids, "source_month", "left")
    return out.select(
        "source_month", F.col("rows").cast("bigint"), "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_copies"),
        F.coalesce("reloaded_ids", F.lit(0)).cast("bigint").alias("reloaded_ids"),
        F.coalesce("identified", F.lit(0)).cast("bigint").alias("identified"))


# ---- jobs over a data folder -------------------------------------------------

def outcome_breakdown_job(spark: SparkSession, data_dir: str, as_of=None, months: int = 12) -> DataFrame:
    crimes = tables(spark, data_dir, "crimes")[0]
    return outcome_breakdown(crimes, resolve_as_of(crimes, as_of), months)


def outcome_lag_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcome_lag_stats(tables(spark, data_dir, "crimes")[0])


def late_reported_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_reported_incidents(tables(spark, data_dir, "crimes")[0])


def unlisted_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unlisted_categories(tables(spark, data_dir, "crimes")[0])


def duplicate_incident_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_incident_report(tables(spark, data_dir, "crimes")[0])


# ---- reference SQL (DuckDB) ----------------------------------------------------

_MONTH_RE = "'^[0-9]{4}-(0[1-9]|1[0-2])$'"


def _mnum(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, {_MONTH_RE}) THEN "
            f"CAST(substr({c}, 1, 4) AS INTEGER) * 12 + CAST(substr({c}, 6, 2) AS INTEGER) END")


OUTCOME_BREAKDOWN_SQL = f"""WITH {AS_OF_SQL},
a AS (SELECT category, outcome_category, count(*) AS incidents FROM crimes
      WHERE crime_date >= (SELECT as_of FROM params) - INTERVAL 12 MONTH GROUP BY ALL)
SELECT category, outcome_category, incidents,
  incidents::DOUBLE / sum(incidents) OVER (PARTITION BY category)::DOUBLE AS share FROM a"""

OUTCOME_LAG_STATS_SQL = f"""WITH l AS (
  SELECT category, {_mnum('outcome_date')} - {_mnum('crime_month')} AS lag FROM crimes
  WHERE regexp_matches(crime_month, {_MONTH_RE}) AND regexp_matches(outcome_date, {_MONTH_RE})
)
SELECT category, count(*) AS incidents, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag,
  avg(lag)::DOUBLE AS mean_lag, CAST(quantile_disc(lag, 0.5) AS INTEGER) AS median_lag
FROM l GROUP BY category"""

LATE_REPORTED_INCIDENTS_SQL = f"""SELECT source_month, count(*) AS rows,
  count(*) FILTER (WHERE {_mnum('crime_month')} < {_mnum('source_month')}) AS late,
  CAST(max(CASE WHEN {_mnum('crime_month')} < {_mnum('source_month')} THEN {_mnum('source_month')} - {_mnum('crime_month')} END) AS INTEGER) AS max_lag_months,
  count(*) FILTER (WHERE NOT coalesce(regexp_matches(crime_month, {_MONTH_RE}), false)) AS bad_month,
  count(*) FILTER (WHERE {_mnum('crime_month')} > {_mnum('source_month')}) AS future
FROM crimes GROUP BY source_month"""

UNLISTED_CATEGORIES_SQL = """SELECT category, category_name, count(*) AS rows, min(crime_date) AS first_month,
  max(crime_date) AS last_month,
  list_sort(list(DISTINCT CASE WHEN starts_with(source_endpoint, 'bulk-csv-archive/') THEN 'bulk-csv-archive/'
       ELSE source_endpoint END) FILTER (WHERE source_endpoint IS NOT NULL)) AS endpoints
FROM crimes WHERE category NOT IN (""" + ", ".join(f"'{s}'" for s in LISTED_SLUGS) + """)
GROUP BY ALL"""

DUPLICATE_INCIDENT_REPORT_SQL = """WITH d AS (
  SELECT source_month, count(*) AS n FROM crimes GROUP BY ALL
),
r AS (SELECT source_month, sum(n)::BIGINT AS rows, count(*) AS distinct_rows FROM (
  SELECT source_month, count(*) AS n FROM crimes
  GROUP BY persistent_id, api_id, category, category_name, crime_month, crime_date, postcode_district, street_name,
    street_id, latitude, longitude, location_type, outcome_category, outcome_date, scraped_at, source_endpoint, source_month
) GROUP BY source_month),
i AS (SELECT source_month, count(*) FILTER (WHERE loads >= 2) AS reloaded_ids, count(*) AS identified FROM (
  SELECT source_month, persistent_id, count(DISTINCT scraped_at) AS loads FROM crimes
  WHERE persistent_id IS NOT NULL GROUP BY ALL) GROUP BY source_month)
SELECT r.source_month, r.rows, r.distinct_rows, (r.rows - r.distinct_rows)::BIGINT AS exact_copies,
  coalesce(i.reloaded_ids, 0)::BIGINT AS reloaded_ids, coalesce(i.identified, 0)::BIGINT AS identified
FROM r LEFT JOIN i ON i.source_month = r.source_month"""
