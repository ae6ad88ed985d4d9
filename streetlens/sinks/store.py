"""Layout of a store: one root folder holding the tables a loader writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import CRIMES_SCHEMA


@dataclass(frozen=True)
class Store:
    """Paths of the stored tables under ``root``."""

    root: str

    @property
    def crimes(self) -> str:
        return f"{self.root}/crimes"

    @property
    def scrape_runs(self) -> str:
        return f"{self.root}/scrape_runs"

    @property
    def street_rejects(self) -> str:
        return f"{self.root}/street_rejects"

    @property
    def api_quarantine(self) -> str:
        return f"{self.root}/api_quarantine"

    @property
    def landed_lines(self) -> str:
        return f"{self.root}/landed_lines"

    @property
    def loaded_files(self) -> str:
        return f"{self.root}/loaded_files"

    @property
    def unreadable_files(self) -> str:
        return f"{self.root}/unreadable_files"

    @property
    def pending_rows(self) -> str:
        return f"{self.root}/pending_rows"

    @property
    def pending_months(self) -> str:
        return f"{self.root}/pending_months"

    @property
    def exports(self) -> str:
        return f"{self.root}/exports"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def escape_partition_value(spark: SparkSession, value: str) -> str:
    """Spark's own escaping of a partition value in a folder name."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.escapePathName(value)


def unescape_partition_value(spark: SparkSession, value: str) -> str:
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.unescapePathName(value)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path`` with ``schema``, or an empty frame when it
    has not been written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_crimes_table(spark: SparkSession, path: str, payload_ids: bool = False) -> DataFrame:
    """The stored incident table with its declared types (partition folders
    source_month and crime_date become columns).

    With ``payload_ids``, a column ``payload_id`` tells which query-feed response a row
    came from; it is NULL for rows of street files."""
    schema = T.StructType([*CRIMES_SCHEMA.fields, T.StructField("payload_id", T.LongType())])
    return read_parquet_or_empty(spark, path, schema if payload_ids else CRIMES_SCHEMA)
