"""Tables that are kept up to date: the stored incidents, the report views and the postcode counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from streetlens.plans import postcode_counts, scheduled_update
from streetlens.schemas import CRIMES_COLUMNS, CRIMES_SCHEMA, TABLE_DDL
from streetlens.session import fresh_dir
from streetlens.sinks import pending
from streetlens.sinks.crimes_table import write_crimes_table
from streetlens.sinks.store import Store
from streetlens.sources.tables import read_table
from tests.conftest import sf_dir
from tests.test_region_reports import incident


def in_order(df) -> list[str]:
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_update_again_and_after_a_stop(spark, monkeypatch):
    data = sf_dir("0.001")

    def new_store() -> Store:
        store = Store(fresh_dir(spark, "update"))
        write_crimes_table(read_table(spark, data, "crimes"), store.crimes)
        return store

    whole = new_store()
    expected = in_order(scheduled_update.scheduled_update_job(spark, data, store=whole))
    assert in_order(scheduled_update.scheduled_update_job(spark, data, store=whole)) == expected

    stopped = new_store()
    put_in_place = pending._put_in_place

    def stop_half_way(spark, store, months):
        put_in_place(spark, store, months[:len(months) // 2])
        raise KeyboardInterrupt

    monkeypatch.setattr(pending, "_put_in_place", stop_half_way)
    with pytest.raises(KeyboardInterrupt):
        scheduled_update.scheduled_update_job(spark, data, store=stopped)
    monkeypatch.undo()
    assert in_order(scheduled_update.scheduled_update_job(spark, data, store=stopped)) == expected


def test_postcode_counts_follow_incidents_and_postcodes(spark):
    path = fresh_dir(spark, "counts")
    places = [("BT1 1AA", 54.6, -5.9), ("BT1 1AB", 54.6, -5.9), ("BT2 1AA", 54.7, -5.9)]
    later = dt.date(2024, 2, 1)
    first = [incident(), incident(), incident(crime_date=later, latitude=54.7)]
    steps = [(first, places), (first, places), ([incident(), incident(crime_date=later)], places), ([incident()], places),
             ([incident()], places[1:]), ([incident()], [("BT1 1AB", 54.8, -5.9)]), ([], places)]
    for incidents, postcodes in steps:
        crimes = spark.createDataFrame(incidents, CRIMES_SCHEMA).select(*CRIMES_COLUMNS)
        gazetteer = spark.createDataFrame(postcodes, TABLE_DDL["gazetteer"])
        kept = postcode_counts.refresh_postcode_counts(crimes, gazetteer, path)
        assert in_order(kept) == in_order(postcode_counts.postcode_month_counts(crimes, gazetteer))
    assert kept.where(F.col("incidents") > 0).count() == 0
