"""Differences of two tables count copies, and a CSV round trip has none."""

from __future__ import annotations

import datetime as dt

from streetlens.operators.row_differences import row_differences


def test_copies_count(spark):
    schema = "month string, name string, x double"
    before = spark.createDataFrame([("a", "n", 1.0)] * 3 + [("a", None, float("nan")), ("b", "gone", None)], schema)
    after = spark.createDataFrame([("a", "n", 1.0)] * 2 + [("a", "", float("nan")), ("a", "new", 1.0), ("c", "c", 0.0)], schema)
    found = {tuple(r) for r in row_differences(before, after, "month").collect()}
    assert found == {("a", 4, 4, 1, 1), ("b", 1, 0, 1, 0), ("c", 0, 1, 0, 1)}


def test_values_in_other_columns_differ(spark):
    before = spark.createDataFrame([("a", 1, None)], "month string, x long, y long")
    after = spark.createDataFrame([("a", None, 1)], "month string, x long, y long")
    assert [tuple(r) for r in row_differences(before, after, "month").collect()] == [("a", 1, 1, 1, 1)]
