"""Rows that two versions of a table do not share, counting copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable(column: str, dtype: str) -> Column:
    """A value as it is compared: NULL text equals empty text, and times are whole seconds."""
    if dtype == "string":
        return F.coalesce(column, F.lit("")).alias(column)
    if dtype == "timestamp":
        return F.date_trunc("second", column).alias(column)
    return F.col(column)


def row_counts(df: DataFrame, by: str) -> DataFrame:
    """How often each different row occurs: (``by``, two hashes, copies).

    Rows are told apart by two 64-bit hashes of all their values, so that neither a shuffle
    nor a kept copy has to hold the rows themselves.
    """
    types = dict(df.dtypes)
    rows = df.select(*[comparable(c, t) for c, t in types.items()])
    values = [*types, *[F.isnull(c) for c in types]]  # a hash passes over NULL
    return (rows.select(by, F.xxhash64(F.lit(1), *values).alias("hash_1"), F.xxhash64(F.lit(2), *values).alias("hash_2"))
            .groupBy(by, "hash_1", "hash_2").agg(F.count(F.lit(1)).alias("copies")))


def count_differences(before: DataFrame, after: DataFrame, by: str) -> DataFrame:
    """``row_differences`` of two tables whose ``row_counts`` are given."""
    sides = [df.withColumns({"_before": F.col("copies") * b, "_after": F.col("copies") * (1 - b)}) for df, b in ((before, 1), (after, 0))]
    rows = sides[0].unionByName(sides[1]).groupBy(by, "hash_1", "hash_2").agg(
        F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    lost = F.col("_before") - F.col("_after")
    return rows.groupBy(by).agg(
        F.sum("_before").alias("before"), F.sum("_after").alias("after"),
        F.sum(F.greatest(lost, F.lit(0))).alias("missing"), F.sum(F.greatest(-lost, F.lit(0))).alias("extra"))


def row_differences(before: DataFrame, after: DataFrame, by: str) -> DataFrame:
    """One row per value of ``by``: rows ``before`` and ``after``, and those ``missing`` and ``extra`` afterwards.

    Both tables have the same columns. Three equal rows before and two afterwards make one missing.
    """
    return count_differences(row_counts(before, by), row_counts(after, by), by)
