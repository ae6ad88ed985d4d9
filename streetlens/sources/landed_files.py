"""Zip archives and unpacked street files as a stream of lines, in the order they land.

Spark lists the files without their content. Tasks then open one file or zip member each
and pass its lines on in chunks, so the size of a file does not matter for memory. A file
or member that cannot be read becomes a row with the reason instead of failing the stream.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ..schemas import STREET_FILE_SUFFIX
from .archives import LINES_AT_ONCE, LISTING_SCHEMA, _open

FILES_SCHEMA = "path string, archive string, published_at timestamp, member string, error string"
LANDED_SCHEMA = "archive string, published_at timestamp, member string, line_no int, line string, error string"
LANDED_COLUMNS = [field.split()[0] for field in LANDED_SCHEMA.split(", ")]
UNREADABLE = (OSError, EOFError, ValueError, RuntimeError, NotImplementedError, zipfile.BadZipFile, zipfile.zlib.error)


def _street_files(suffix: str):
    """The street files in each landed file; an unpacked one belongs to the archive its folder is named for."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, published in zip(pdf["path"], pdf["modificationTime"]):
                *_, folder, name = path.rsplit("/", 2)
                if not name.endswith(".zip"):
                    rows.append((path, folder, published, name, None))
                    continue
                try:
                    with _open(path) as file, zipfile.ZipFile(file) as archive:
                        rows += [(path, name, published, member, None) for member in archive.namelist() if member.endswith(suffix)]
                except UNREADABLE as problem:
                    rows.append((path, name, published, None, repr(problem)))
            yield pd.DataFrame(rows, columns=["path", "archive", "published_at", "member", "error"])
    return find


def _chunks(path: str, archive: str, member: str) -> Iterator[tuple]:
    """Numbered lines of a street file, unpacked or inside a zip archive."""
    with _open(path) as file:
        if path.endswith(".zip"):
            with zipfile.ZipFile(file) as zipped, zipped.open(member) as raw:
                yield from batched(enumerate(io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n")), LINES_AT_ONCE)
        else:
            yield from batched(enumerate(io.TextIOWrapper(file, encoding="utf-8", errors="replace", newline="\n")), LINES_AT_ONCE)


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, archive, published, member, error in pdf.itertuples(index=False):
            try:
                for chunk in _chunks(path, archive, member) if member else ():
                    yield pd.DataFrame([(archive, published, member, i, line.removesuffix("\n"), None) for i, line in chunk],
                                       columns=LANDED_COLUMNS)
            except UNREADABLE as problem:
                error = repr(problem)
            if error:
                yield pd.DataFrame([(archive, published, member, None, None, error)], columns=LANDED_COLUMNS)


def stream_landed_files(spark: SparkSession, folder: str, suffix: str = STREET_FILE_SUFFIX,
                        files_per_batch: int | None = None) -> DataFrame:
    """Lines (archive, published_at, member, line_no, line, error) of street files as they land below ``folder``.

    ``*.zip`` files are archives; ``*.csv`` files are unpacked street files and lie in a folder
    named for their archive. A file's modification time counts as its publication. Files of
    any age are read, each path once. Rows with an ``error`` tell which file or member cannot be read.
    """
    reader = (spark.readStream.format("binaryFile").schema(LISTING_SCHEMA).option("recursiveFileLookup", True)
              .option("pathGlobFilter", f"{{*.zip,*{suffix}}}").option("maxFileAge", "36500d"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(folder).select("path", "modificationTime").mapInPandas(_street_files(suffix), FILES_SCHEMA)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "archive", "member").mapInPandas(_lines, LANDED_SCHEMA)
