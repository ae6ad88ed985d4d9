"""Append-only run log: one audit row per month a loader processes."""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..schemas import AUDIT_DISTRICT, SCRAPE_RUNS_SCHEMA

log = logging.getLogger(__name__)


def audit_row(month: str, started_at: dt.datetime, completed_at: dt.datetime, status: str,
              accepted: int, error: str | None = None, district: str = AUDIT_DISTRICT) -> tuple:
    """SUCCESS rows carry the accepted count as found and written; FAILED rows
    carry 0 and 0 with the error text."""
    ok = status == "SUCCESS"
    n = int(accepted) if ok else 0
    return (str(uuid.uuid4()), month, district, started_at, completed_at, status, n, n,
            None if ok else (error or "failed"))


def audit_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCRAPE_RUNS_SCHEMA)


def append_audit(spark: SparkSession, rows: list[tuple], path: str) -> DataFrame:
    """Append audit rows; a failed audit write is logged and not raised."""
    frame = audit_frame(spark, rows)
    try:
        frame.write.mode("append").parquet(path)
    except Exception as exc:  # the load itself already succeeded or failed on its own
        log.error("audit write failed: %s", exc)
    return frame


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
