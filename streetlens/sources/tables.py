"""Typed reads of the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLE_DDL


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Column pruning and filters reach the Parquet scan, so callers select only
    what they use.
    """
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(TABLE_DDL[name])
    return reader.parquet(table_path(data_dir, name))
