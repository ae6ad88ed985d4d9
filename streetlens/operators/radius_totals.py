"""Totals of labelled counts around many places, without a row for every pair of a node and a place.

In a dense area every place has thousands of street nodes nearby, each with many
labels, and joining them row by row makes far more rows than the totals have.
Here the nodes and the places of one grid cell meet in blocks of bounded size. The
nodes of a block are taken in small groups that lie close together: a group that is
wholly inside a place's circle adds its sums at once, one that is wholly outside is
left out, and only groups on the edge are measured node by node. Denser nodes make
smaller groups, so the edge holds an ever smaller share of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import EARTH_RADIUS_M, haversine_array, sphere_points
from .spatial import finite_points, point_cells, probe_cells

BLOCK_ROWS = 1_000
GROUP_NODES = 32
# Wider cells than those of joins by rows: every cell that a circle touches gives it a row of totals.
TOTALS_CELL_DEG = 0.02
# On a sphere of radius 1: nodes this close to a circle's edge are always measured exactly.
EDGE_SLACK = 1e-9


def _blocks(df: DataFrame, keys: list[str], order: list[str], members: list[str], name: str) -> DataFrame:
    """Rows of equal ``keys`` packed into arrays of at most BLOCK_ROWS structs."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (df.withColumn("_block", F.floor((place - 1) / BLOCK_ROWS))
            .groupBy(*keys, "_block").agg(F.collect_list(F.struct(*members)).alias(name)).drop("_block"))


def _close_together(lat: np.ndarray, lng: np.ndarray) -> np.ndarray:
    """An order of the points in which neighbours lie close to each other, along a Z-shaped curve."""
    curve = np.zeros(len(lat), np.int64)
    for values, shift in ((lat, 0), (lng, 1)):
        low, high = values.min(), values.max()
        steps = ((values - low) * (1023 / (high - low) if high > low else 0)).astype(np.int64)
        for bit in range(10):
            curve |= (steps >> bit & 1) << 2 * bit + shift
    return np.argsort(curve, kind="stable")


def _sums_nearby(lat: np.ndarray, lng: np.ndarray, counts: np.ndarray,
                 place_lat: np.ndarray, place_lng: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per place, the sum of the rows of ``counts`` whose nodes are within its radius."""
    order = _close_together(lat, lng)
    lat, lng, counts = lat[order], lng[order], counts[order]
    starts = np.arange(0, len(lat), GROUP_NODES)
    sizes = np.diff(np.append(starts, len(lat)))
    points = sphere_points(lat, lng)
    centres = np.add.reduceat(points, starts) / sizes[:, None]
    reach = np.maximum.reduceat(np.linalg.norm(points - np.repeat(centres, sizes, axis=0), axis=1), starts)
    apart = np.linalg.norm(sphere_points(place_lat, place_lng)[:, None] - centres, axis=2)
    limit = 2 * np.sin(np.minimum(radius / EARTH_RADIUS_M, np.pi) / 2)[:, None]
    inside = apart + reach <= limit - EDGE_SLACK
    sums = inside.astype(np.float64) @ np.add.reduceat(counts, starts)
    on_edge = ~inside & (apart - reach <= limit + EDGE_SLACK)
    for group in np.flatnonzero(on_edge.any(axis=0)):
        at, nodes = np.flatnonzero(on_edge[:, group]), slice(starts[group], starts[group] + GROUP_NODES)
        near = haversine_array(place_lat[at, None], place_lng[at, None], lat[nodes], lng[nodes]) <= radius[at, None]
        sums[at] += near.astype(np.float64) @ counts[nodes]
    return sums


def _block_totals(nodes: pa.StructArray, places: pa.StructArray) -> pa.RecordBatch:
    labels = nodes.field("labels")
    entries = labels.flatten()
    coded = entries.field("label").dictionary_encode("encode")
    counts = np.zeros((len(nodes), len(coded.dictionary)))
    node = np.repeat(np.arange(len(nodes)), labels.value_lengths().to_numpy())
    counts[node, coded.indices.to_numpy()] = entries.field("cnt").to_numpy()
    sums = _sums_nearby(*(nodes.field(c).to_numpy() for c in ("latitude", "longitude")), counts,
                        *(places.field(c).to_numpy() for c in ("probe_lat", "probe_lng", "radius")))
    place, label = np.nonzero(sums)
    found, first = np.unique(place, return_index=True)
    totals = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(label)), pa.array(sums[place, label].astype(np.int64))],
                                        names=["label", "total"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(place)), pa.int32()), totals)
    return pa.RecordBatch.from_arrays([places.field("id").take(pa.array(found)), lists], names=["id", "totals"])


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for nodes, places in zip(batch.column("nodes"), batch.column("places")):
            yield _block_totals(nodes.values, places.values)


def _totals_by_block(counts: DataFrame, places: DataFrame, same: list[str] | None) -> DataFrame:
    """Totals of each place, one row for every block of nodes with some nearby: (id, totals)."""
    keys = [*(same or []), "_cy", "_cx"]
    nodes = (finite_points(counts).groupBy("latitude", "longitude", *(same or []))
             .agg(F.collect_list(F.struct("label", "cnt")).alias("labels")))
    nodes = _blocks(point_cells(nodes, "latitude", "longitude", TOTALS_CELL_DEG), keys, ["latitude", "longitude"],
                    ["latitude", "longitude", "labels"], "nodes")
    around = finite_points(places, "probe_lat", "probe_lng").withColumn("radius", F.col("radius").cast("double"))
    around = _blocks(probe_cells(around, "probe_lat", "probe_lng", F.col("radius"), TOTALS_CELL_DEG), keys,
                     ["probe_lat", "probe_lng"], ["id", "probe_lat", "probe_lng", "radius"], "places")
    total = T.StructType([T.StructField("label", T.StringType()), T.StructField("total", T.LongType())])
    schema = T.StructType([T.StructField("id", places.schema["id"].dataType), T.StructField("totals", T.ArrayType(total))])
    return nodes.join(around, keys).select("nodes", "places").mapInArrow(_totals, schema)


def totals_within_radius(counts: DataFrame, places: DataFrame, same: list[str] | None = None) -> DataFrame:
    """Per place and label, the sum of ``cnt`` over all nodes within the place's radius: (id, label, total).

    ``counts(latitude, longitude, label, cnt)`` has one row per node and label, and
    ``places(id, probe_lat, probe_lng, radius)`` one per id. Columns named in ``same`` are in
    both and must be equal, such as a time window. Places without any incident nearby have no row.
    """
    return (_totals_by_block(counts, places, same).select("id", F.inline("totals"))
            .groupBy("id", "label").agg(F.sum("total").alias("total")))


def total_maps_within_radius(counts: DataFrame, places: DataFrame, same: list[str] | None = None) -> DataFrame:
    """``totals_within_radius`` with one row per place: (id, totals), a map from labels, which can't be NULL."""
    def added(sums: Column, more: Column) -> Column:
        return F.map_zip_with(sums, more, lambda label, a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))

    blocks = (_totals_by_block(counts, places, same).select("id", F.map_from_entries("totals").alias("totals"))
              .groupBy("id").agg(F.collect_list("totals").alias("blocks")))
    rest = F.slice("blocks", F.lit(2), F.size("blocks"))
    return blocks.select("id", F.aggregate(rest, F.element_at("blocks", 1), added).alias("totals"))
