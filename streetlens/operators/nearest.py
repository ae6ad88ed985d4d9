"""Exact nearest gazetteer point for every street node.

Search runs level by level on grids of doubling cell size. At each level a
node looks at the gazetteer points in its 3 x 3 block of cells; any point
outside the block is at least a known distance away (one cell of latitude, or
one cell of longitude at the block's worst latitude), so the best candidate is
final when it is strictly closer than that bound. Unresolved nodes move to the
next, coarser level; the last level's block covers the globe. No candidate
list is capped, and no pair is formed outside the blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, haversine_m
from ..session import cut_lineage
from .broadcast import broadcast_if_small
from .spatial import finite_points

# Grid levels as the number of longitude columns around the globe: each level
# divides 360 degrees exactly (so columns wrap cleanly at +-180) and is 2 to 5
# times coarser than the one before, from 0.01 degree cells to one cell.
LEVEL_COLUMNS = (36000, 18000, 9000, 4500, 2250, 1125, 375, 125, 25, 5, 1)


def _bound_m(lat, cell_deg: float):
    """Least distance from a node to any point outside its 3 x 3 block."""
    c = math.radians(cell_deg)
    phi = F.radians(lat)
    far_lat = F.least(F.abs(phi) + F.lit(c), F.lit(math.pi / 2))
    h = F.cos(phi) * F.cos(far_lat) * F.lit(math.sin(c / 2) ** 2)
    lng_bound = 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.greatest(h, F.lit(0.0))))
    return F.least(F.lit(EARTH_RADIUS_M * c), lng_bound)


def nearest_points(nodes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(latitude, longitude, nearest_postcode, distance_m) for every distinct
    finite node; ties go to the smallest postcode text. Gazetteer rows without
    both coordinates are ignored."""
    gaz = (finite_points(gazetteer).select("postcode", F.col("latitude").alias("g_lat"),
                                           F.col("longitude").alias("g_lng")))
    pending = cut_lineage(finite_points(nodes).select("latitude", "longitude").distinct())
    found = []
    for n_cols in LEVEL_COLUMNS:
        c = 360.0 / n_cols
        last = n_cols == 1
        half = n_cols // 2
        wrap = lambda x: F.pmod(x + half, F.lit(n_cols)) - half
        gcells = gaz.select("*", F.floor(F.col("g_lat") / c).alias("_cy"),
                            wrap(F.floor(F.col("g_lng") / c)).alias("_cx"))
        offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
        ncells = (pending
                  .withColumn("_cy", F.explode(F.transform(offsets, lambda d: F.floor(F.col("latitude") / c) + d)))
                  .withColumn("_cx", F.explode(F.array_distinct(F.transform(
                      offsets, lambda d: wrap(F.floor(F.col("longitude") / c) + d))))))
        joined = ncells.join(gcells, ["_cy", "_cx"])
        dist = haversine_m(F.col("latitude"), F.col("longitude"), F.col("g_lat"), F.col("g_lng"))
        best = (joined.withColumn("_d", dist).groupBy("latitude", "longitude")
                .agg(F.min(F.struct("_d", "postcode")).alias("_b")))
        ok = F.lit(True) if last else (F.col("_b._d") < _bound_m(F.col("latitude"), c) - F.lit(1e-6))
        resolved = cut_lineage(best.where(ok).select(
            "latitude", "longitude", F.col("_b.postcode").alias("nearest_postcode"),
            F.col("_b._d").alias("distance_m")))
        found.append(resolved)
        if last:
            break
        pending = cut_lineage(pending.join(resolved.select("latitude", "longitude"), ["latitude", "longitude"],
                                           "left_anti"))
        if pending.limit(1).count() == 0:
            break
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def assign_nearest_district(crimes: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Every incident row with the district of its nearest gazetteer postcode
    (the part before the space) and the distance; rows without finite
    coordinates keep their district and get NULL nearest_postcode."""
    nodes = finite_points(crimes).select("latitude", "longitude").distinct()
    near = broadcast_if_small(nearest_points(nodes, gazetteer))
    j = crimes.join(near, ["latitude", "longitude"], "left")
    district = F.when(F.col("nearest_postcode").isNotNull(),
                      F.substring_index(F.col("nearest_postcode"), " ", 1)).otherwise(F.col("postcode_district"))
    cols = [district.alias(c) if c == "postcode_district" else F.col(c) for c in crimes.columns]
    return j.select(*cols, "nearest_postcode", "distance_m")
