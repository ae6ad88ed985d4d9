"""Shared helpers of the report and job modules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import is_strict_month
from ..sources.tables import read_table


def default_as_of(crimes: DataFrame) -> dt.date:
    """Reports default to the first day after the newest loaded month.

    That is the first of the month after the greatest well-formed source_month
    (the month of the file or request a row came from), so trailing windows end
    with the newest load. One small aggregate over a single column.
    """
    row = (crimes.where(is_strict_month("source_month"))
           .agg(F.max("source_month").alias("m")).collect()[0])
    if row["m"] is None:
        return dt.date.today()
    year, month = int(row["m"][:4]), int(row["m"][5:7])
    return dt.date(year + month // 12, month % 12 + 1, 1)


def resolve_as_of(crimes: DataFrame, as_of) -> dt.date | str:
    return default_as_of(crimes) if as_of is None else as_of


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
