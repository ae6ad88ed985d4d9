"""Radius joins on a sphere, planned as grid-cell equi-joins.

A bare distance condition between two tables plans as a nested loop. Instead
each probe is given the grid cells its bounding box touches, each point its
single cell, and the two are equi-joined on the cell before the exact
haversine test. A point lies in exactly one cell, so no pair appears twice.
Longitudes wrap at +-180 degrees; a circle that covers a pole takes every
longitude cell of its latitude band.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, cell_index, haversine_m, lat_half_deg, lng_half_deg
from ..functions.numbers import is_finite
from .broadcast import broadcast_if_small

# Default grid: 0.01 degree cells (about 1.1 km north-south).
CELL_DEG = 0.01
# Tolerance added to the bounding box so rounding never drops a point that the
# exact distance test would keep.
BOX_SLACK_DEG = 1e-9
# A cell with more points than BUSY_CELL is spread over up to SKEW_SALTS tasks when probes are shuffled.
SKEW_SALTS = 16
BUSY_CELL = 100_000
# Multiples of CELL_DEG that divide the circle of longitude.
CELL_STEPS = (1, 2, 3, 4, 5, 6, 8, 9, 10)


def finite_points(df: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Rows whose two coordinates are finite; others can never match."""
    return df.where(is_finite(lat) & is_finite(lng))


def point_cells(df: DataFrame, lat: str, lng: str, cell_deg: float = CELL_DEG) -> DataFrame:
    return df.withColumn("_cy", cell_index(lat, cell_deg)).withColumn("_cx", cell_index(lng, cell_deg))


def probe_cells(probes: DataFrame, lat: str, lng: str, radius: Column, cell_deg: float = CELL_DEG) -> DataFrame:
    """Explode each probe into every cell of its bounding box (columns _cy, _cx)."""
    n_cols = int(round(360.0 / cell_deg))
    dlat = lat_half_deg(radius)
    dlng = lng_half_deg(F.col(lat), radius)
    lo_y = F.floor((F.col(lat) - dlat) / cell_deg).cast("long")
    hi_y = F.floor((F.col(lat) + dlat) / cell_deg).cast("long")
    all_x = dlng.isNull() | (dlng >= 180)
    lo_x = F.when(all_x, F.lit(-(n_cols // 2))).otherwise(F.floor((F.col(lng) - dlng) / cell_deg)).cast("long")
    hi_x = F.when(all_x, F.lit(n_cols - n_cols // 2 - 1)).otherwise(F.floor((F.col(lng) + dlng) / cell_deg)).cast("long")
    half = n_cols // 2
    # column indices wrapped into [-half, n_cols - half); a box that spans the
    # whole circle of longitude would otherwise list a cell twice
    wrapped = F.array_distinct(F.transform(
        F.sequence(lo_x, hi_x), lambda x: (F.pmod(x + half, F.lit(n_cols)) - half).cast("long")))
    return (probes
            .withColumn("_dlat", dlat)
            .withColumn("_dlng", F.when(~all_x, dlng))
            .withColumn("_cy", F.explode(F.sequence(lo_y, hi_y)))
            .withColumn("_cx", F.explode(wrapped)))


def cell_size(radius_m: float) -> float:
    """A cell about as high as a circle of ``radius_m``, so that its box touches few cells."""
    height = math.degrees(2 * radius_m / EARTH_RADIUS_M) / CELL_DEG
    return CELL_DEG * next((step for step in CELL_STEPS if step >= height), CELL_STEPS[-1])


def _salted(pts: DataFrame, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deal the points of busy cells to several salts and repeat only those cells' probes, once per salt.

    A point's salt comes from its row position, so a retried task salts the same way, and
    each point still meets each probe cell exactly once.
    """
    busy = (pts.groupBy("_cy", "_cx").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUSY_CELL)
            .select("_cy", "_cx", F.least(F.ceil(F.col("n") / BUSY_CELL), F.lit(SKEW_SALTS)).cast("long").alias("_salts")))
    salts = F.coalesce("_salts", F.lit(1).cast("long"))
    pts = (pts.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(busy), ["_cy", "_cx"], "left")
           .withColumn("_salt", F.pmod("_row", salts)).drop("_row", "_salts"))
    cells = (cells.join(F.broadcast(busy), ["_cy", "_cx"], "left")
             .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1))).drop("_salts"))
    return pts, cells


def within_radius(points: DataFrame, probes: DataFrame, radius, *,
                  point_lat: str = "latitude", point_lng: str = "longitude",
                  probe_lat: str = "probe_lat", probe_lng: str = "probe_lng",
                  extra_keys: list[tuple[str, str]] | None = None,
                  cell_deg: float | None = None, distance_col: str = "distance_m") -> DataFrame:
    """All (point, probe) pairs with haversine distance <= radius metres.

    ``radius`` is a number or a column of ``probes``. Points and probes without
    finite coordinates never match. ``extra_keys`` adds equality conditions
    (point column, probe column) to the cell join, such as a month. The probe
    side is broadcast when its measured size allows.
    """
    r = radius if isinstance(radius, Column) else F.lit(float(radius))
    if cell_deg is None:
        cell_deg = CELL_DEG if isinstance(radius, Column) else cell_size(radius)
    pts = point_cells(finite_points(points, point_lat, point_lng), point_lat, point_lng, cell_deg)
    prb = finite_points(probes, probe_lat, probe_lng).withColumn("_radius", r.cast("double"))
    all_cells = probe_cells(prb, probe_lat, probe_lng, F.col("_radius"), cell_deg)
    cells = broadcast_if_small(all_cells)
    cond = [pts["_cy"] == cells["_cy"], pts["_cx"] == cells["_cx"]]
    if cells is all_cells and not pts.isStreaming:
        # too many probe cells to broadcast: the join shuffles on the cell, and a
        # busy cell would land in one task
        pts, cells = _salted(pts, cells)
        cond = [pts["_cy"] == cells["_cy"], pts["_cx"] == cells["_cx"], pts["_salt"] == cells["_salt"]]
    for pc, qc in (extra_keys or []):
        cond.append(pts[pc] == cells[qc])
    joined = pts.join(cells, cond).drop(pts["_cy"]).drop(pts["_cx"]).drop(cells["_cy"]).drop(cells["_cx"])
    if "_salt" in pts.columns:
        joined = joined.drop(pts["_salt"]).drop(cells["_salt"])
    # cheap bounding-box test first; the trigonometry runs only inside the box
    dlng = F.abs(F.col(point_lng) - F.col(probe_lng))
    in_box = ((F.abs(F.col(point_lat) - F.col(probe_lat)) <= F.col("_dlat") + BOX_SLACK_DEG)
              & (F.col("_dlng").isNull() | (F.least(dlng, 360.0 - dlng) <= F.col("_dlng") + BOX_SLACK_DEG)))
    dist = haversine_m(F.col(probe_lat), F.col(probe_lng), F.col(point_lat), F.col(point_lng))
    return (joined.where(in_box).withColumn(distance_col, dist)
            .where(F.col(distance_col) <= F.col("_radius")).drop("_radius", "_dlat", "_dlng"))


def probes_renamed(probes: DataFrame, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    return probes.withColumnRenamed(lat, "probe_lat").withColumnRenamed(lng, "probe_lng")
