"""Bringing the stored incident table up to date with all that has landed from both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sinks.api_table import merge_payload_table
from ..sinks.crimes_table import write_crimes_table
from ..sinks.pending import clear_pending, finish_pending
from ..sinks.store import Store, read_crimes_table
from ..sources.api_payloads import quarantine
from ..sources.street_files import latest_month_lines
from .api_ingest import UPSERT_API_INCIDENTS_SQL, spread, upsert_into_store
from .common import tables
from .street_ingest import NORMALISE_STREET_ROWS_SQL, PLAN_MONTH_LOADS_SQL, load_months, plan_month_loads, stored_decisions


def scheduled_update(availability: DataFrame, lines: DataFrame, payloads: DataFrame, store: Store, scraped_at=None) -> DataFrame:
    """Load new and re-issued months from their street files, then merge the query-feed responses.

    A street file replaces only the rows that earlier street files gave its month. Running the
    job again changes nothing, and a run after a stop ends with the same table: rows of a
    response without a persistent_id are taken out before the response is merged again.
    Returns the whole stored table.
    """
    spark = lines.sparkSession
    unfinished = finish_pending(spark, store)
    checked = stored_decisions(latest_month_lines(lines))
    plan = plan_month_loads(availability, lines, read_crimes_table(spark, store.crimes), checked=checked)
    months = {row["source_month"] for row in plan.where(F.col("action").isin("load", "reload")).collect()} | set(unfinished)
    if months:
        chosen = spark.createDataFrame([(month,) for month in sorted(months)], "source_month string")
        load_months(lines, chosen, store, scraped_at, keep_query_rows=True, checked=checked)
        clear_pending(spark, store)

    ids = payloads.select("payload_id").distinct()
    stored = read_crimes_table(spark, store.crimes, payload_ids=True)
    unnamed = F.col("persistent_id").isNull() & F.col("payload_id").isNotNull()
    others = stored.where(~unnamed).unionByName(stored.where(unnamed).join(ids, "payload_id", "left_anti"))
    upsert_into_store(others, payloads, store)
    merge_payload_table(quarantine(spread(payloads)), ids, store.api_quarantine)
    return read_crimes_table(spark, store.crimes)


def scheduled_update_job(spark: SparkSession, data_dir: str, scraped_at=None, store: Store | None = None) -> DataFrame:
    """Update a store that holds the folder's incident table; a given store is updated as it is."""
    crimes, availability, lines, payloads = tables(spark, data_dir, "crimes", "availability", "street_lines", "api_payloads")
    if store is None:
        store = Store(fresh_dir(spark, "update"))
        write_crimes_table(crimes, store.crimes)
    return scheduled_update(availability, lines, payloads, store, scraped_at)


# ---- reference SQL (DuckDB) ----------------------------------------------------

SCHEDULED_UPDATE_SQL = f"""WITH due AS (SELECT source_month FROM ({PLAN_MONTH_LOADS_SQL}) WHERE action IN ('load', 'reload')),
loaded AS (SELECT * FROM ({NORMALISE_STREET_ROWS_SQL}) WHERE source_month IN (FROM due)),
kept AS (
  SELECT * FROM crimes WHERE source_month NOT IN (FROM due) OR source_endpoint IS NULL
    OR NOT starts_with(source_endpoint, 'bulk-csv-archive/')
),
updated AS (SELECT * REPLACE (date_trunc('second', scraped_at) AS scraped_at) FROM kept UNION ALL BY NAME SELECT * FROM loaded)
SELECT * FROM ({UPSERT_API_INCIDENTS_SQL.replace("FROM crimes", "FROM updated")})"""
