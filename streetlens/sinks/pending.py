"""Replacing months of the incident table so that a stop at any point can be made good.

Spark replaces folders one after the other, so a job that is stopped meanwhile can leave a
month half new or without some of its rows. The new months are therefore written in full
beside the table first, then marked as complete, and only then put in place. The next run
puts marked months in place again before it does anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import BULK_ENDPOINT_PREFIX
from .crimes_table import prepare_crimes, write_crimes_table
from .store import Store, read_crimes_table, read_parquet_or_empty

MARKS_DDL = "source_month string, street_file boolean"


def replace_months(rows: DataFrame, store: Store, months: list[str], street_files: bool = False) -> None:
    """Make ``rows`` the whole content of ``months``; they may be read from the stored table.

    With ``street_files``, the months stay marked until ``clear_pending``, since their load
    has more to write.
    """
    spark = rows.sparkSession
    prepare_crimes(rows).write.mode("overwrite").parquet(store.pending_rows)
    _mark(spark, store, [(month, street_files) for month in months])
    _put_in_place(spark, store, months)
    if not street_files:
        clear_pending(spark, store)


def replace_street_rows(accepted: DataFrame, store: Store, months: list[str]) -> None:
    """Replace the rows that street files gave ``months`` and keep those of the query feed."""
    spark = accepted.sparkSession
    finish_pending(spark, store)
    from_file = F.coalesce(F.col("source_endpoint").startswith(BULK_ENDPOINT_PREFIX), F.lit(False))
    kept = read_crimes_table(spark, store.crimes, payload_ids=True).where(F.col("source_month").isin(months) & ~from_file)
    replace_months(kept.unionByName(accepted, allowMissingColumns=True), store, months, street_files=True)


def finish_pending(spark: SparkSession, store: Store) -> list[str]:
    """Put marked months in place; returns those whose street file has to be loaded again."""
    marked = read_parquet_or_empty(spark, store.pending_months, spark.createDataFrame([], MARKS_DDL).schema).collect()
    if marked:
        _put_in_place(spark, store, [row["source_month"] for row in marked])
    return [row["source_month"] for row in marked if row["street_file"]]


def clear_pending(spark: SparkSession, store: Store) -> None:
    _mark(spark, store, [])


def _mark(spark: SparkSession, store: Store, marks: list[tuple[str, bool]]) -> None:
    spark.createDataFrame(marks, MARKS_DDL).coalesce(1).write.mode("overwrite").parquet(store.pending_months)


def _put_in_place(spark: SparkSession, store: Store, months: list[str]) -> None:
    write_crimes_table(read_crimes_table(spark, store.pending_rows, payload_ids=True), store.crimes, replace_months=months)
