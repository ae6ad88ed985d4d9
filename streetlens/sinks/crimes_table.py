"""The partitioned incident table.

Rows are stored under source_month=<month>/crime_date=<date>/ folders and
sorted by district, date and category inside each file, so month and date
filters prune folders and row-group statistics skip the rest. Writes use
dynamic partition overwrite: a batch replaces exactly the source months it
carries (plus any months named in ``replace_months``) and leaves every other
month untouched, so reloading a month twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import EPOCH
from ..schemas import CRIMES_COLUMNS
from .store import escape_partition_value, unescape_partition_value

PARTITION_COLUMNS = ["source_month", "crime_date"]


def prepare_crimes(crimes: DataFrame) -> DataFrame:
    """Stored form of incident rows: NULL crime_date becomes 1970-01-01 and
    scraped_at is truncated to whole seconds. A column payload_id is kept if there is one."""
    cols = []
    for c in CRIMES_COLUMNS:
        if c == "crime_date":
            cols.append(F.coalesce(F.col(c).cast("date"), F.lit(EPOCH)).alias(c))
        elif c == "scraped_at":
            cols.append(F.date_trunc("second", F.col(c).cast("timestamp")).alias(c))
        else:
            cols.append(F.col(c))
    if "payload_id" in crimes.columns:
        cols.append(F.col("payload_id").cast("bigint"))
    return crimes.select(*cols)


def write_crimes_table(crimes: DataFrame, path: str, replace_months: list[str] | None = None) -> list[str]:
    """Write a batch; returns the source months it replaced.

    An empty batch with no ``replace_months`` changes nothing. Date folders of a
    replaced month that the batch no longer fills are emptied, so a reload never
    leaves stale rows behind.
    """
    spark = crimes.sparkSession
    rows = prepare_crimes(crimes)
    parts = rows.select(*PARTITION_COLUMNS).distinct().collect()
    new_dates: dict[str, set[str]] = {}
    for p in parts:
        new_dates.setdefault(p["source_month"], set()).add(p["crime_date"].isoformat())
    months = sorted(set(new_dates) | set(replace_months or []))
    if not months:
        return []
    if parts:
        (rows.hint("rebalance", *PARTITION_COLUMNS)
         .sortWithinPartitions(*PARTITION_COLUMNS, "postcode_district", "category")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITION_COLUMNS).parquet(path))
    _empty_stale_dates(rows, path, months, new_dates)
    return months


def _empty_stale_dates(rows: DataFrame, path: str, months: list[str], new_dates: dict[str, set[str]]) -> None:
    """Empty the date folders of replaced months that the batch did not fill.

    One glob lists the date folders of every replaced month at once.
    """
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    escaped = {escape_partition_value(spark, m): m for m in months}
    pattern = jvm.org.apache.hadoop.fs.Path(
        f"{path}/source_month={{{','.join(_glob_escape(e) for e in escaped)}}}/crime_date=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    data_cols = [c for c in CRIMES_COLUMNS if c not in PARTITION_COLUMNS]
    empty = rows.select(*data_cols).limit(0)
    for status in found:
        if not status.isDirectory():
            continue
        leaf = status.getPath()
        month = escaped.get(leaf.getParent().getName().split("=", 1)[1])
        date = unescape_partition_value(spark, leaf.getName().split("=", 1)[1])
        if month is not None and date not in new_dates.get(month, set()):
            empty.write.mode("overwrite").parquet(leaf.toString())


def _glob_escape(text: str) -> str:
    """Escape the characters Hadoop globs treat specially."""
    return "".join("\\" + ch if ch in "{}[]*?,\\" else ch for ch in text)
