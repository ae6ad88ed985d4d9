"""Size-checked broadcasting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task instead of
# shuffling the large side of a join.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return ``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The row count is measured (one small job), so the broadcast side has a
    proven bound; larger inputs are returned unmarked and join by shuffle, where
    adaptive execution still splits skewed partitions. A small side stays
    cached (it is at most ``max_rows`` rows) so the join does not recompute it.
    """
    max_rows = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.limit(max_rows + 1).count()
    if n <= max_rows:
        # the measured rows are reused for the broadcast instead of recomputed
        kept.count()
        return F.broadcast(kept)
    kept.unpersist()
    return df
