"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from ..session import fresh_dir

_lists: list[list[str]] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared working folder and return it reread.

    A later step then reads only the columns it needs, and a lost executor
    costs no more than the tasks it was running. Zstandard takes less disk than the default
    for texts, and no buffers outside the heap that grow with the longest of them.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    for paths in _lists:
        paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def listed_tables() -> Iterator[list[str]]:
    """The folders that ``stored`` writes inside the block."""
    paths: list[str] = []
    _lists.append(paths)
    try:
        yield paths
    finally:
        _lists[:] = [other for other in _lists if other is not paths]


def remove_tables(paths: list[str], still_read: DataFrame) -> None:
    """Delete tables listed by ``listed_tables``, but for those that ``still_read`` reads."""
    spark = still_read.sparkSession
    used = {part for file in still_read.inputFiles() for part in file.split("/")}
    for path in paths:
        if path.rsplit("/", 1)[-1] not in used:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
