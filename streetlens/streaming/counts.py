"""Count tables kept current by streaming aggregations.

The running counts live in the stream's checkpointed state store; no
watermark is set, so late rows of old months still count. Every micro-batch
rewrites the small result table (complete output mode), so after a restart
the next batch restores it from state without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.radius_totals import totals_within_radius
from ..operators.spatial import finite_points, probes_renamed

DISTRICT_MONTH_KEYS = ["postcode_district", "crime_month", "crime_date", "category", "category_name"]


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start_district_month_counts(crimes_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Start the stream that keeps district-month-category counts in ``out_path``."""
    counts = crimes_stream.groupBy(*DISTRICT_MONTH_KEYS).agg(F.count(F.lit(1)).alias("crime_count"))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite(out_path)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_watchlist_counts(crimes_stream: DataFrame, probes: DataFrame, out_path: str, checkpoint: str,
                           radius_m: float = 500.0, available_now: bool = True):
    """Start the stream that keeps monthly counts of incidents within
    ``radius_m`` of every watched postcode in ``out_path``. The state holds counts
    per street node and month, which meet the watched postcodes after every batch."""
    nodes = (finite_points(crimes_stream).groupBy("latitude", "longitude", F.col("crime_month").alias("label"))
             .agg(F.count(F.lit(1)).alias("cnt")))
    places = probes_renamed(probes).select(F.col("postcode").alias("id"), "probe_lat", "probe_lng", F.lit(radius_m).alias("radius"))

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = totals_within_radius(batch, places)
        totals.select(F.col("id").alias("postcode"), F.col("label").alias("crime_month"), "total").write.mode("overwrite").parquet(out_path)

    writer = nodes.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
