"""Landed archives and unpacked street files as a table of lines.

Both readers produce the landed-lines shape (archive, published_at, member,
line_no, line) that the street-file pipeline consumes.

Zip archives: Spark lists the archive paths (the binary-file source without
its content column, so no bytes reach the driver); one pandas task per archive
lists its members, members are spread over tasks, and each task opens only its
own member and emits its physical lines in chunks. Workers need only the standard
library and a path every executor can open.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_AT_ONCE = 50_000
LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
LINES_SCHEMA = "archive string, published_at timestamp, member string, line_no int, line string"
MEMBERS_SCHEMA = "archive_path string, archive string, published_at timestamp, member string"


def _open(uri: str):
    """Open a path for reading on an executor (local paths, or any scheme
    pyarrow's file systems understand)."""
    from urllib.parse import unquote, urlparse
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return open(unquote(parsed.path), "rb")
    from pyarrow import fs
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def _list_members(batches):
    import zipfile
    for pdf in batches:
        rows = []
        for path, published in zip(pdf["path"], pdf["modificationTime"]):
            name = path.rstrip("/").rsplit("/", 1)[-1]
            with _open(path) as fh, zipfile.ZipFile(fh) as zf:
                for info in zf.infolist():
                    rows.append((path, name, published, info.filename))
        yield pd.DataFrame(rows, columns=["archive_path", "archive", "published_at", "member"])


def _read_members(batches):
    import io
    import zipfile
    from itertools import batched
    columns = ["archive", "published_at", "member", "line_no", "line"]
    for pdf in batches:
        for path, name, published, member in zip(pdf["archive_path"], pdf["archive"], pdf["published_at"], pdf["member"]):
            if member.endswith("/"):
                yield pd.DataFrame([(name, published, member, None, None)], columns=columns)
                continue
            with _open(path) as fh, zipfile.ZipFile(fh) as zf, zf.open(member) as raw:
                lines = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n")
                for some in batched(enumerate(lines), LINES_AT_ONCE):
                    yield pd.DataFrame([(name, published, member, i, line.removesuffix("\n")) for i, line in some],
                                       columns=columns)


def read_archives(spark: SparkSession, paths: str | list[str], suffix: str | None = None,
                  member_tasks: int | None = None) -> DataFrame:
    """Lines of the members of zip archives at ``paths`` (globs allowed).

    ``suffix`` keeps only members whose name ends with it (directory entries
    are kept as rows with NULL line_no and line). Members are spread over
    ``member_tasks`` tasks (default: the session's shuffle partitions).
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
               .load(paths))
    return _archive_lines(listing, suffix, member_tasks)


def stream_archives(spark: SparkSession, folder: str, suffix: str | None = None,
                    member_tasks: int | None = None) -> DataFrame:
    """As read_archives, for zip archives as they land in ``folder``; each is read once."""
    listing = (spark.readStream.format("binaryFile").schema(LISTING_SCHEMA).option("pathGlobFilter", "*.zip")
               .load(folder))
    return _archive_lines(listing, suffix, member_tasks)


def _archive_lines(listing: DataFrame, suffix: str | None, member_tasks: int | None) -> DataFrame:
    members = listing.select("path", "modificationTime").mapInPandas(_list_members, MEMBERS_SCHEMA)
    if suffix:
        members = members.where(F.col("member").endswith(suffix) | F.col("member").endswith("/"))
    n = member_tasks or int(listing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(n, "archive", "member").mapInPandas(_read_members, LINES_SCHEMA)


def read_street_files(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    """Lines of already unpacked street files under ``path`` (searched
    recursively): the archive is the folder given, the member the file's path
    below it and published_at the file's modification time."""
    root = path.rstrip("/")
    files = (spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
             .select("value", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("published_at")))
    member = F.regexp_replace(F.col("file_path"), r"^.*?" + _escape(root.split(":", 1)[-1]) + "/", "")
    text = F.regexp_replace(F.col("value"), r"\n$", "")
    return files.select(F.lit(root.rsplit("/", 1)[-1]).alias("archive"), "published_at", member.alias("member"),
                        F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line")) \
        .select("archive", "published_at", "member", F.col("line_no").cast("int"), "line")


def _escape(text: str) -> str:
    import re
    return re.escape(text)
