"""Sending one loaded batch to the stored table, CSV files, or both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import AUDIT_DISTRICT
from ..session import cut_lineage
from .audit import append_audit, audit_row, now_utc
from .crimes_table import write_crimes_table
from .csv_export import export_csv
from .store import Store

MODES = ("table", "csv", "both")


def route_outputs(crimes: DataFrame, store: Store, mode: str = "table", label: str = AUDIT_DISTRICT) -> DataFrame:
    """Write to the table ('table'), CSV ('csv') or the table and then CSV
    ('both'). Audit rows are written only when the table is written. Returns
    (destination, rows) per destination written."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    spark = crimes.sparkSession
    batch = cut_lineage(crimes)
    out = []
    if mode in ("table", "both"):
        started = now_utc()
        months = write_crimes_table(batch, store.crimes)
        per_month = {r["source_month"]: r["n"] for r in
                     batch.groupBy("source_month").agg(F.count(F.lit(1)).alias("n")).collect()}
        done = now_utc()
        append_audit(spark, [audit_row(m, started, done, "SUCCESS", per_month.get(m, 0)) for m in months],
                     store.scrape_runs)
        out.append(("table", sum(per_month.values())))
    if mode in ("csv", "both"):
        files = export_csv(batch, store.exports, label)
        out.append(("csv", sum(r["rows"] for r in files.collect())))
    return spark.createDataFrame(out, "destination string, rows bigint")
