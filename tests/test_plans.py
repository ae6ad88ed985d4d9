"""Plan shapes the result hash cannot see: join strategies, pushdown, pruning."""

import datetime as dt
import json
from streetlens.plans import area_reports, district_reports
from streetlens.schemas import CRIMES_SCHEMA
from streetlens.session import fresh_dir
from streetlens.sinks.crimes_table import write_crimes_table
from streetlens.sinks.store import read_crimes_table
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_table_prunes_partitions(spark):
    crimes = spark.read.parquet(f"{sf_dir('0.001')}/crimes.parquet")
    path = fresh_dir(spark, "plan")
    write_crimes_table(crimes, path)
    stored = read_crimes_table(spark, path)
    plan = plan_of(district_reports.district_scorecard(stored, dt.date(2024, 7, 1)))
    assert "PartitionFilters: [isnotnull(crime_date" in plan and "(crime_date#" in plan


def test_report_order(spark):
    d = sf_dir("0.01")
    rows = district_reports.district_yoy_trend_job(spark, d).collect()
    keys = [(r["yoy_change_pct"] is None, -(r["yoy_change_pct"] or 0), r["postcode_district"]) for r in rows]
    assert keys == sorted(keys)
    rows = district_reports.street_hotspots_job(spark, d).collect()
    assert [r["total_crimes"] for r in rows] == sorted((r["total_crimes"] for r in rows), reverse=True)


def test_summary_documents_count_unnamed_labels_apart(spark):
    def crime(category_name: str | None, month: str) -> tuple:
        return (None, 1, "x", category_name, month, dt.date(2024, 5, 1), "BT1", "s", 1, 54.6, -5.93, "", None, None, None, None, month)

    crimes = spark.createDataFrame([crime(None, "2024-05"), crime("", "2024-05"), crime("c=", ""), crime("c=", "2024-05")], CRIMES_SCHEMA)
    requests = spark.createDataFrame([(1, "bt1 1aa", 300, 6)], "request_id long, postcode string, radius_m int, months int")
    gazetteer = spark.createDataFrame([("BT1 1AA", 54.6, -5.93)], "postcode string, latitude double, longitude double")
    summary = area_reports.area_summary(crimes, requests, gazetteer, dt.date(2024, 6, 1))
    document = json.loads(area_reports.area_summary_documents(summary).first()["document"])
    assert document["totalCrimes"] == 4
    assert [(c.get("category_name"), c["total"]) for c in document["byCategory"]] == [("c=", 2), (None, 1), ("", 1)]
    assert [(m["crime_month"], m["total"]) for m in document["monthlyTrend"]] == [("", 1), ("2024-05", 3)]
