"""Loading, storing and exporting, on small hand-built inputs and round trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streetlens.plans import  street_ingest
from streetlens.plans.street_ingest import ingest, load_months, reconcile_loads, resume_backfill
from streetlens.schemas import CRIMES_COLUMNS, SCRAPE_RUNS_SCHEMA
from streetlens.session import fresh_dir
from streetlens.sinks.crimes_table import write_crimes_table
from streetlens.sinks.csv_export import export_csv, read_csv_export
from streetlens.sinks.store import Store, read_crimes_table, read_parquet_or_empty
from tests.conftest import sf_dir

HEADER = "Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,LSOA name,Crime type,Last outcome category,Context"
# made-up street file with the feed's dirty cases
STREET_FILE = [
    HEADER,
    ",2024-01,F,F,-5.93,54.6,On or near Mill Lane,,,Anti-social behaviour,,",
    ",2024-01,F,F,-5.93,54.6,On or near Mill Lane,,,Anti-social behaviour,,",
    ',,F,F,-5.93,54.604,"On or near ""Old"" Quay, East",,,Criminal damage and arson,Under investigation,',
    "",
    ",2024-13,F,F,-5.923,54.6,,,,Drugs,,",
    ",2023-12,F,F,-5.93,54.605,On or near King's Row,,,Burglary",
    ",2024-01,F,F,-5.93,54.6,On or near Mill Lane,,",
    ",2024-01,F,F,,,No Location,,,Robbery,,",
    ",2024-01,F,F,west,54.6,On or near Mill Lane,,,Robbery,,",
    ",2024-01,F,F,-5.93,54.6,On or near Mill Lane,",
]
PUBLISHED = dt.datetime(2024, 3, 1, 12, 0, 0)
SCRAPED = dt.datetime(2024, 3, 2, 8, 0, 0)


def archive_lines(spark, extra=()):
    rows = [("a1.zip", PUBLISHED, "2024-01/2024-01-northern-ireland-street.csv", i, s)
            for i, s in enumerate(STREET_FILE)]
    rows += [("a1.zip", PUBLISHED, "2024-02/2024-02-northern-ireland-street.csv", 0, HEADER),
             ("a1.zip", PUBLISHED, "2024-02/", None, None),
             ("a1.zip", PUBLISHED, "2024-01/2024-01-other-force-street.csv", 0, HEADER),
             ("a1.zip", PUBLISHED, "2024-01/2024-01-other-force-street.csv", 1, STREET_FILE[1])]
    rows += list(extra)
    return spark.createDataFrame(rows, "archive string, published_at timestamp, member string, line_no int, line string")


def test_street_file_rows_and_audit(spark):
    lines = archive_lines(spark)
    store = Store(fresh_dir(spark, "test"))
    out = ingest(lines, store, 24, scraped_at=SCRAPED)
    rows = out.orderBy("crime_month", "category").collect()
    assert len(rows) == 6
    by_cat = {r["category"]: r for r in rows}
    assert by_cat["criminal-damage-and-arson"]["street_name"] == "On or near Old Quay, East"
    assert by_cat["criminal-damage-and-arson"]["crime_month"] == "2024-01"
    assert by_cat["drugs"]["crime_date"] == dt.date(1970, 1, 1) and by_cat["drugs"]["street_name"] is None
    assert by_cat["burglary"]["crime_date"] == dt.date(2023, 12, 1) and by_cat["burglary"]["source_month"] == "2024-01"
    assert by_cat[""]["category_name"] == ""
    assert all(r["postcode_district"] == "NI" and r["source_endpoint"] == "bulk-csv-archive/2024-01" for r in rows)
    runs = {r["target_month"]: r for r in read_parquet_or_empty(spark, store.scrape_runs, SCRAPE_RUNS_SCHEMA).collect()}
    assert set(runs) == {"2024-01", "2024-02"}
    assert (runs["2024-01"]["status"], runs["2024-01"]["records_found"], runs["2024-01"]["records_written"]) == ("SUCCESS", 6, 6)
    assert runs["2024-02"]["records_written"] == 0 and runs["2024-02"]["status"] == "SUCCESS"
    rejects = spark.read.parquet(store.street_rejects).collect()
    assert sorted(r["reason"] for r in rejects) == ["bad_coordinates", "bad_coordinates", "short_row"]
    assert all(r["ok"] for r in reconcile_loads(lines, store).collect())
    # loading again gives the same table
    ingest(lines, store, 24, scraped_at=SCRAPED)
    again = read_crimes_table(spark, store.crimes).orderBy("crime_month", "category").collect()
    assert again == rows


def test_named_month_argument_checked(spark):
    with pytest.raises(ValueError):
        street_ingest.ingest_named_month_job(spark, sf_dir("0.001"), month="2024-1")


def test_later_issue_replaces_month(spark):
    later = dt.datetime(2024, 4, 1)
    extra = [("a2.zip", later, "2024-01-northern-ireland-street.csv", 0, HEADER),
             ("a2.zip", later, "2024-01-northern-ireland-street.csv", 1, STREET_FILE[1])]
    lines = archive_lines(spark, extra)
    store = Store(fresh_dir(spark, "test"))
    out = ingest(lines, store, month="2024-01", scraped_at=SCRAPED)
    assert out.count() == 1
    report = street_ingest.reload_revised_months(lines, store, SCRAPED).collect()
    assert [(r["source_month"], r["latest_archive"], r["previous_archive"], r["previous_rows"], r["latest_rows"],
             r["changed_lines"]) for r in report] == [("2024-01", "a2.zip", "a1.zip", 6, 1, 0)]


def test_resume_equals_one_run(spark):
    lines = spark.read.parquet(f"{sf_dir('0.001')}/street_lines.parquet")
    scraped = dt.datetime(2024, 10, 1)
    full = spark.createDataFrame(ingest(lines, Store(fresh_dir(spark, "full")), 24, scraped_at=scraped).collect(),
                                 read_crimes_table(spark, fresh_dir(spark, "none")).schema)
    store = Store(fresh_dir(spark, "part"))
    months = sorted(r[0] for r in street_ingest.select_last_months(lines, 24).collect())
    load_months(lines, spark.createDataFrame([(m,) for m in months[:5]], "source_month string"), store, scraped)
    resumed = resume_backfill(lines, store, 24, scraped)
    assert resumed.count() == full.count() and resumed.exceptAll(full).count() == 0
    n_runs = read_parquet_or_empty(spark, store.scrape_runs, SCRAPE_RUNS_SCHEMA).count()
    again = resume_backfill(lines, store, 24, scraped)
    assert again.exceptAll(full).count() == 0
    assert read_parquet_or_empty(spark, store.scrape_runs, SCRAPE_RUNS_SCHEMA).count() == n_runs


def test_table_write_replaces_months_only(spark):
    crimes = spark.read.parquet(f"{sf_dir('0.001')}/crimes.parquet")
    path = fresh_dir(spark, "table")
    write_crimes_table(crimes, path)
    write_crimes_table(crimes, path)
    stored = read_crimes_table(spark, path)
    want = crimes.select(*CRIMES_COLUMNS).withColumn("scraped_at", F.date_trunc("second", "scraped_at"))
    assert stored.count() == crimes.count() and stored.exceptAll(want).count() == 0
    month = crimes.where(F.col("source_month").isNotNull()).select("source_month").first()[0]
    # reload the month with a single row: its other date folders must empty out
    one = crimes.where(F.col("source_month") == month).limit(1)
    write_crimes_table(one, path)
    stored = read_crimes_table(spark, path)
    assert stored.where(F.col("source_month") == month).count() == 1
    assert stored.where(F.col("source_month") != month).count() == crimes.where(F.col("source_month") != month).count()


def test_csv_round_trip(spark):
    crimes = spark.read.parquet(f"{sf_dir('0.001')}/crimes.parquet")
    out = fresh_dir(spark, "csv")
    files = export_csv(crimes, out).collect()
    assert sum(r["rows"] for r in files) == crimes.count()
    export_csv(crimes, out)
    back = read_csv_export(spark, out).select(*CRIMES_COLUMNS)
    assert back.count() == crimes.count() and back.exceptAll(crimes.select(*CRIMES_COLUMNS)).count() == 0


def test_csv_keeps_every_row_under_a_record_limit(spark, tmp_path):
    crimes = spark.read.parquet(f"{sf_dir('0.001')}/crimes.parquet").limit(50)
    crimes = crimes.withColumn("street_name", F.lit("made up,\nfor the test"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        export_csv(crimes, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    back = read_csv_export(spark, str(tmp_path))
    assert back.count() == 50 and back.select("street_name").distinct().collect() == [("made up,\nfor the test",)]


# a made-up query-feed response with the feed's dirty cases
API_BODY = """[{"category": "anti-social-behaviour", "persistent_id": "", "id": 1, "month": "2024-01", "extra": true,
  "location_type": "Force", "outcome_status": null,
  "location": {"latitude": "54.6", "longitude": "-5.93", "street": {"id": 7, "name": "On or near Mill Lane"}}},
 {"category": "drugs", "persistent_id": "abc", "id": "2", "month": "2024-1", "location": null,
  "outcome_status": {"category": "Under investigation", "date": "2024-02"}},
 {"category": "x", "id": 3, "month": "2024-02", "location": {"latitude": 54.598050, "longitude": "", "street": null}}]"""
