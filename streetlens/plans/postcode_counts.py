"""A lookup table of monthly incident counts around every postcode, kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.spatial import finite_points, within_radius
from ..session import fresh_dir
from ..sinks.store import list_dirs, read_parquet_or_empty
from .area_reports import DEFAULT_RADIUS_M, node_counts
from .common import tables
from .sql_common import haversine_sql

COUNTED_BY = ["crime_date", "crime_month", "category_name"]
COUNTS_DDL = "postcode string, crime_date date, crime_month string, category_name string, incidents bigint"


def postcode_month_counts(crimes: DataFrame, gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Incidents within the radius of each located postcode, by date, month text and category name.

    Incidents are counted per street node first, and postcodes at one place are searched once.
    """
    postcodes = finite_points(gazetteer).select("postcode", F.col("latitude").alias("probe_lat"), F.col("longitude").alias("probe_lng"))
    near = (within_radius(node_counts(crimes, COUNTED_BY), postcodes.select("probe_lat", "probe_lng").distinct(), radius_m)
            .groupBy("probe_lat", "probe_lng", *COUNTED_BY).agg(F.sum("cnt").alias("incidents")))
    return postcodes.join(near, ["probe_lat", "probe_lng"]).select("postcode", *COUNTED_BY, "incidents")


def refresh_postcode_counts(crimes: DataFrame, gazetteer: DataFrame, path: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Bring the lookup table at ``path`` up to date and return it.

    A digest of what each date was counted from is kept beside the table. Only dates whose
    incidents changed are counted again, or all dates if postcodes or the radius changed. The
    digests are written last, so a stopped refresh is done again.
    """
    spark = crimes.sparkSession
    places = _digest(finite_points(gazetteer), ["postcode", "latitude", "longitude"]).first()
    source = f"{places['n']} {places['hashes']} {float(radius_m)}"
    new = {row["crime_date"]: f"{row['n']} {row['hashes']} {source}"
           for row in _digest(finite_points(crimes), ["latitude", "longitude", *COUNTED_BY], "crime_date").collect()}
    digests = f"{path}_digests"
    digest_schema = spark.createDataFrame([], "crime_date date, digest string").schema
    old = {row["crime_date"]: row["digest"] for row in read_parquet_or_empty(spark, digests, digest_schema).collect()}
    changed = [date for date in new.keys() | old.keys() if new.get(date) != old.get(date)]
    counts_schema = spark.createDataFrame([], COUNTS_DDL).schema
    if changed:
        counts = postcode_month_counts(crimes.where(F.col("crime_date").isin(changed)), gazetteer, radius_m)
        stale = {f"crime_date={date}" for date in changed} & set(list_dirs(spark, path))
        for folder in sorted(stale):  # a date without incidents near any postcode gets no new folder
            spark.createDataFrame([], counts_schema).drop("crime_date").write.mode("overwrite").parquet(f"{path}/{folder}")
        (counts.hint("rebalance", "crime_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("crime_date").parquet(path))
        spark.createDataFrame(list(new.items()), digest_schema).coalesce(1).write.mode("overwrite").parquet(digests)
    return read_parquet_or_empty(spark, path, counts_schema)


def _digest(rows: DataFrame, columns: list[str], *keys: str) -> DataFrame:
    """Row count and sum of row hashes, which differ when the rows do."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("hashes"))


def postcode_month_counts_job(spark: SparkSession, data_dir: str, radius_m: float = DEFAULT_RADIUS_M,
                              path: str | None = None) -> DataFrame:
    crimes, gazetteer = tables(spark, data_dir, "crimes", "gazetteer")
    return refresh_postcode_counts(crimes, gazetteer, path or fresh_dir(spark, "postcode-counts"), radius_m)


# ---- reference SQL (DuckDB) ----------------------------------------------------

POSTCODE_MONTH_COUNTS_SQL = f"""WITH nodes AS (
  SELECT latitude, longitude, crime_date, crime_month, category_name, count(*) AS n FROM crimes
  WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL
)
SELECT p.postcode, n.crime_date, n.crime_month, n.category_name, CAST(sum(n.n) AS BIGINT) AS incidents
FROM gazetteer p JOIN nodes n ON abs(n.latitude - p.latitude) < 0.01
  AND {haversine_sql('p.latitude', 'p.longitude', 'n.latitude', 'n.longitude')} <= 500
WHERE isfinite(p.latitude) AND isfinite(p.longitude) GROUP BY ALL"""
