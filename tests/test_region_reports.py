"""Hand-written cases of the reports over the whole region."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streetlens.plans import region_reports
from streetlens.plans.street_ingest import plan_month_loads
from streetlens.schemas import CRIMES_SCHEMA, TABLE_DDL

DAY, LOADED = dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)


def incident(**values) -> tuple:
    """A made-up stored row of a street file, but for ``values``."""
    row = {"category": "drugs", "category_name": "Drugs", "crime_month": "2024-01", "crime_date": DAY, "postcode_district": "NI",
           "latitude": 54.6, "longitude": -5.9, "scraped_at": LOADED, "source_endpoint": "bulk-csv-archive/2024-01",
           "source_month": "2024-01"} | values
    return tuple(row.get(name) for name in CRIMES_SCHEMA.names)


def test_query_rows_cancel_as_many_bulk_rows(spark):
    asked = {"source_endpoint": "point", "postcode_district": "BT1"}
    rows = [*[incident(outcome_category=o) for o in ("b", "b", "a", None, "c")],
            incident(**asked, persistent_id="x"), incident(**asked, persistent_id="x", scraped_at=dt.datetime(2024, 3, 1)),
            incident(**asked, api_id=7), incident(**asked, api_id=7), incident(**asked),
            incident(category="possession-of-weapons", latitude=None), incident(**asked, category="weapons", latitude=None)]
    found = region_reports.unify_feeds(spark.createDataFrame(rows, CRIMES_SCHEMA)).collect()
    bulk = [r for r in found if r.postcode_district == "NI"]
    # three query incidents stay at the place, so the three smallest of its five bulk rows go
    assert sorted((r.category, r.category_name, r.outcome_category) for r in bulk) == [
        ("drugs", "Drugs", "b"), ("drugs", "Drugs", "c"), ("weapons", "Weapons", None)]
    assert sorted((r.persistent_id or "", r.api_id or 0, r.scraped_at.month) for r in found if r not in bulk) == [
        ("", 0, 2), ("", 0, 2), ("", 7, 2), ("x", 0, 3)]


def test_ranks_share_ties_and_count_quiet_postcodes(spark):
    gazetteer = spark.createDataFrame([("BT1 1AA", 54.6, -5.9), ("BT1 1AB", 54.6, -5.9), ("BT1 2AA", 54.7, -5.9), ("BT2", 54.8, -5.9),
                                       ("BT2 9ZZ", None, -5.9)], TABLE_DDL["gazetteer"])
    crimes = spark.createDataFrame([incident(), incident(), incident(latitude=54.7), incident(crime_date=dt.date(2020, 1, 1))], CRIMES_SCHEMA)
    found = region_reports.postcode_safety_ranking(crimes, gazetteer, "2024-02-01").collect()
    assert {r.postcode: tuple(r)[1:] for r in found} == {
        "BT1 1AA": ("BT1", 2, 3, 0.0, 0.0), "BT1 1AB": ("BT1", 2, 3, 0.0, 0.0),
        "BT1 2AA": ("BT1", 1, 2, 0.5, pytest.approx(2 / 3)), "BT2": ("BT2", 0, 1, 0.75, 0.0)}


def test_outcomes_that_come_and_go(spark):
    outcomes = [None, "charged", "charged", None, None]
    rows = [incident(persistent_id="x", outcome_category=o, scraped_at=dt.datetime(2024, 2, day + 1)) for day, o in enumerate(outcomes)]
    found = region_reports.outcome_revisions(spark.createDataFrame(rows * 2 + [incident()], CRIMES_SCHEMA)).collect()
    assert sorted((r.loaded_at.day, r.previous_loaded_at.day, r.old_outcome, r.new_outcome) for r in found) == [
        (2, 1, None, "charged"), (4, 3, "charged", None)]


def test_runs_of_months_without_incidents(spark):
    rows = [incident(postcode_district=d, crime_date=dt.date(*day), source_month=m) for d, day, m in (
        ("BT1", (2023, 12, 1), "2023-11"), ("BT1", (2024, 3, 1), "2024-04"), ("BT2", (1970, 1, 1), "2024-13"))]
    found = region_reports.district_month_gaps(spark.createDataFrame(rows, CRIMES_SCHEMA)).collect()
    months = {d: sorted((r.month_start.month, r.gap_start.month, r.gap_months) for r in found if r.postcode_district == d)
              for d in ("BT1", "BT2")}
    assert months == {"BT1": [(1, 1, 2), (2, 1, 2), (4, 4, 1), (11, 11, 1)],
                      "BT2": [(1, 11, 6), (2, 11, 6), (3, 11, 6), (4, 11, 6), (11, 11, 6), (12, 11, 6)]}
    assert region_reports.district_month_gaps(spark.createDataFrame([], CRIMES_SCHEMA)).count() == 0


def test_all_actions_of_a_load_plan(spark):
    listed = ",".join(f'{{"date":"2024-0{m}"}}' for m in (1, 2, 3, 4, 5))
    availability = spark.createDataFrame([(LOADED, 200, f"[{listed}]"), (LOADED, 500, '[{"date":"2024-09"}]')], TABLE_DDL["availability"])
    line = ",2024-01,F,F,-5.93,54.6,On or near Mill Lane,,,Drugs,,"  # made up
    lines = [("a.zip", published, f"2024-0{m}-northern-ireland-street.csv", i, text) for m, published, texts in (
        (1, LOADED, ["head", line]), (2, LOADED, ["head"]), (3, dt.datetime(2024, 4, 1), ["head", line]), (4, LOADED, ["head", line]))
        for i, text in enumerate(texts)]
    stored = [incident(source_month=m) for m in ("2024-03", "2024-04")]
    plan = plan_month_loads(availability, spark.createDataFrame(lines, TABLE_DDL["street_lines"]), spark.createDataFrame(stored, CRIMES_SCHEMA))
    assert {r.source_month: (r.accepted, r.stored, r.action) for r in plan.collect()} == {
        "2024-01": (1, 0, "load"), "2024-02": (0, 0, "wait"), "2024-03": (1, 1, "reload"), "2024-04": (1, 1, "current"),
        "2024-05": (0, 0, "wait")}
