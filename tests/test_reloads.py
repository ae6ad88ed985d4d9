"""Loading again into a store that already holds rows, and inputs that come in parts."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from streetlens.operators.polygons import crimes_in_polygon, parse_rings
from streetlens.plans.street_ingest import ingest
from streetlens.schemas import SCRAPE_RUNS_SCHEMA
from streetlens.session import fresh_dir
from streetlens.sinks.csv_export import read_csv_export
from streetlens.sinks.store import Store, read_parquet_or_empty
from tests.test_ingest_and_sinks import SCRAPED, archive_lines

PAYLOADS = ("payload_id long, http_status int, body string, query_month string, endpoint string, "
            "postcode_district string, fetched_at timestamp")


def payloads(spark, *rows):
    """Made-up responses: (payload_id, body, month queried, day fetched)."""
    return spark.createDataFrame([(i, 200, body, month, "crimes-street/all-crime", "BT1", dt.datetime(2024, 5, day))
                                  for i, body, month, day in rows], PAYLOADS)


def incident(key, month, more=""):
    return f'{{"id": 1, "persistent_id": "{key}", "category": "drugs", "month": "{month}"{more}}}'


def test_ingest_to_csv_leaves_table_and_audit_alone(spark):
    lines, store = archive_lines(spark), Store(fresh_dir(spark, "csv-only"))
    assert ingest(lines, store, scraped_at=SCRAPED, output="csv").count() == 0
    assert read_csv_export(spark, store.exports).count() == 6
    assert read_parquet_or_empty(spark, store.scrape_runs, SCRAPE_RUNS_SCHEMA).count() == 0
    assert ingest(lines, store, scraped_at=SCRAPED, output="both").count() == 6


def test_rings_with_tabs_bare_fractions_and_far_vertices(spark):
    areas = spark.createDataFrame([(1, "0,0:0,\t1:1 ,1:1,0"), (2, ".5,.5:.5,2:2,2"), (3, "0,0:0,1e12:1,1e12:1,0"),
                                   (4, "0,0:0,x:1,1"), (1, "0,0:0,\t1:1 ,1:1,0")], "area_id long, poly string")
    assert [r["area_id"] for r in parse_rings(areas).where("invalid_reason is not null").collect()] == [4]
    crimes = spark.createDataFrame([("p", 0.75, 0.25), ("q", 0.5, 1e9)], "persistent_id string, latitude double, longitude double")
    crimes = crimes.select("*", F.lit("2024-01").alias("crime_month"), F.lit(1).alias("api_id"),
                           F.lit("drugs").alias("category"), F.lit(None).cast("string").alias("street_name"))
    hits = crimes_in_polygon(crimes, areas, "2024-01").collect()
    assert sorted((r["area_id"], r["persistent_id"]) for r in hits) == [(1, "p"), (1, "p"), (3, "p"), (3, "q")]
