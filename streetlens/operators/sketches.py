"""One-pass summaries for very large tables: distinct counts, heavy hitters
and uniform samples."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

HLL_LG_K = 14


def location_key(cols: list[str]):
    """Text key of a tuple of columns in which NULL is a value of its own."""
    parts = [F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n")) for c in cols]
    return F.concat_ws("\u0001", *parts)


def approx_distinct(df: DataFrame, group: list[str], cols: list[str], lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group, an HLL estimate of the distinct ``cols`` tuples (NULL is a
    value). Sketches merge map-side, so a hot group costs one small sketch per
    task; small cardinalities are counted exactly by the sketch's list mode."""
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(location_key(cols), lg_k)).cast("bigint").alias("est"))


def heavy_hitters(df: DataFrame, cols: list[str], phi: float) -> DataFrame:
    """Locations carrying at least a ``phi`` share of all rows, with counts
    that are never high and at most phi * N / 2 low (Misra-Gries).

    Each task keeps at most k = ceil(2 / phi) counters over its rows; summing
    the per-task summaries bounds the undercount by N / (k + 1) < phi * N / 2,
    and reporting counts >= phi * N / 2 keeps every location with share >= phi
    and none below phi / 2.
    """
    k = int(math.ceil(2.0 / phi))
    schema = ", ".join(f"{c} {t}" for c, t in df.select(*cols).dtypes) + ", cnt long, _total long"

    def summarise(batches):
        counts: dict = {}
        total = 0
        for pdf in batches:
            total += len(pdf)
            vc = pdf.groupby(cols, dropna=False).size()
            for key, n in vc.items():
                key = key if isinstance(key, tuple) else (key,)
                key = tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in key)
                counts[key] = counts.get(key, 0) + int(n)
            if len(counts) > k:
                cut = sorted(counts.values(), reverse=True)[k]
                counts = {key: n - cut for key, n in counts.items() if n > cut}
        rows = [list(key) + [n, 0] for key, n in counts.items()]
        rows.append([None] * len(cols) + [0, total])
        yield pd.DataFrame(rows, columns=cols + ["cnt", "_total"])

    summaries = cut_lineage(df.select(*cols).mapInPandas(summarise, schema))
    total = summaries.agg(F.sum("_total")).collect()[0][0] or 0
    merged = summaries.where(F.col("cnt") > 0).groupBy(*cols).agg(F.sum("cnt").alias("est_count"))
    return merged.where(F.col("est_count") >= F.lit(phi * total / 2.0))


def sample_shares(df: DataFrame, col: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample (each row independently with probability ``fraction``)
    and each value's share of the sample."""
    sampled = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = sampled.groupBy(col).agg(F.count(F.lit(1)).alias("sampled"))
    return counts.withColumn("est_share", F.col("sampled") / F.sum("sampled").over(Window.partitionBy()))
