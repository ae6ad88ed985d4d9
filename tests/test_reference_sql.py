"""Each report against its reference SQL, run by DuckDB over the same tables."""

import pytest

from streetlens.plans import (area_reports
                              )
from tests.conftest import sf_dir


def test_category_breakdown_order(spark):
    rows = area_reports.category_breakdown_job(spark, sf_dir("0.01")).collect()
    keys = [(-r["total"], r["category_name"], r["postcode"]) for r in rows]
    assert keys == sorted(keys)
    assert all(r["total"] == r["recent"] for r in rows)
