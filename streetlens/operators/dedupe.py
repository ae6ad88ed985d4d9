"""Keeping the latest loaded row per key.

Each is one aggregation: per key, the maximum of a struct whose first fields
are the ordering columns and whose remaining fields are the whole row. Struct
ordering compares field by field with NULL lowest, which gives the required
tie-breaks, and a max aggregate is combined map-side, so a key holding a large
share of the table never lands in one task as a sorted group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order_first: list[str] | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key`` (NULLs equal): the greatest by ``order_first`` then
    the whole row in column order."""
    columns = columns or df.columns
    order_first = order_first or ["scraped_at"]
    pick = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_first)],
                          F.struct(*columns).alias("_row"))).alias("_best")
    return df.groupBy(*key).agg(pick).select("_best._row.*")


def dedupe_by_persistent_id(crimes: DataFrame) -> DataFrame:
    """Latest row per non-NULL persistent_id; rows without one pass through."""
    ided = crimes.where(F.col("persistent_id").isNotNull())
    return latest_per_key(ided, ["persistent_id"]).unionByName(crimes.where(F.col("persistent_id").isNull()))


def collapse_by_sort_key(crimes: DataFrame) -> DataFrame:
    """One row per (postcode_district, crime_date, category), latest loaded
    winning, as a replacing merge on that sort key would leave the table."""
    return latest_per_key(crimes, ["postcode_district", "crime_date", "category"])


def dedupe_by_street_node(crimes: DataFrame) -> DataFrame:
    """One row per place key (district, date, category, street, latitude,
    longitude), latest loaded winning."""
    return latest_per_key(crimes, ["postcode_district", "crime_date", "category", "street_name",
                                   "latitude", "longitude"])
