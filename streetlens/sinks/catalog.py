"""Exposing the stored tables and the four report views to SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import CRIMES_DDL, SCRAPE_RUNS_DDL
from .report_views import REPORT_VIEWS
from .store import Store, list_dirs

VIEW_NAMES = tuple(REPORT_VIEWS)


def register_catalog(spark: SparkSession, store: Store, as_of) -> DataFrame:
    """Create the crimes and scrape_runs tables over the store if absent (never
    emptied; a name registered earlier for another store is re-registered) and
    (re)create the four report views for ``as_of``. Running it again changes
    nothing. The catalog keeps the views as SQL text, so every session that uses it
    reads them by name. Returns (name, kind, rows)."""
    # a name registered earlier for another store is unregistered first; the
    # tables are external, so dropping the name never touches their files
    for name, path in (("crimes", store.crimes), ("scrape_runs", store.scrape_runs)):
        current = _location(spark, name)
        if current is not None and current != _qualified(spark, path):
            if not _is_external(spark, name):
                raise ValueError(f"table {name} already exists as a managed table elsewhere; not replacing it")
            spark.sql(f"DROP TABLE {name}")
    if not list_dirs(spark, store.crimes):  # files without rows give the views their columns
        empty = spark.createDataFrame([], CRIMES_DDL).drop("source_month", "crime_date")
        empty.write.mode("overwrite").parquet(f"{store.crimes}/source_month=1970-01/crime_date=1970-01-01")
    spark.sql(f"CREATE TABLE IF NOT EXISTS crimes ({CRIMES_DDL}) USING parquet "
              f"PARTITIONED BY (source_month, crime_date) LOCATION '{store.crimes}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS scrape_runs ({SCRAPE_RUNS_DDL}) USING parquet "
              f"LOCATION '{store.scrape_runs}'")
    spark.catalog.recoverPartitions("crimes")
    spark.catalog.refreshTable("crimes")
    spark.catalog.refreshTable("scrape_runs")
    files = "parquet.`" + _qualified(spark, store.crimes).replace("`", "``") + "`"
    for name, text in REPORT_VIEWS.items():
        query = text.format(crimes=files, as_of=as_of)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        spark.sql(f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {name} AS {query}")
    rows = [("crimes", "table", spark.table("crimes").count()),
            ("scrape_runs", "table", spark.table("scrape_runs").count())]
    rows += [(name, "view", spark.table(name).count()) for name in VIEW_NAMES]
    return spark.createDataFrame(rows, "name string, kind string, rows bigint")


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def _location(spark: SparkSession, name: str) -> str | None:
    """Qualified storage location of a registered table, or None."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return _qualified(spark, rows[0]["data_type"]) if rows else None


def _is_external(spark: SparkSession, name: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Type'").collect()
    return bool(rows) and rows[0]["data_type"].upper() == "EXTERNAL"
