"""streetlens: street-level incident analytics on Spark.

Loads monthly street files and query-feed responses into a partitioned
incident table, and answers location questions (radius, polygon, district)
for whole tables of postcodes at once. Every operator takes and returns
DataFrames; nothing is collected to the driver except small scalars.
"""

__all__ = ["schemas", "session"]
