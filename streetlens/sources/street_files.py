"""Street files inside landed archives.

The landed-lines table holds one row per physical line of every archive
member. A street file is a member whose name ends with the region's suffix
(directory entries end with '/'); its month is the base name minus the suffix.
Line positions count only non-blank lines, 0 being the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..operators.broadcast import broadcast_if_small
from ..schemas import STREET_FILE_SUFFIX

# Physical line numbers are grouped in blocks of this many when numbering the
# non-blank lines, so no single task ever sorts a whole (possibly huge) file.
LINE_BLOCK = 4096

FILE_KEYS = ["archive", "member"]


def street_file_month(member, suffix: str = STREET_FILE_SUFFIX):
    """Month label of a street-file member, NULL for any other member."""
    m = F.col(member) if isinstance(member, str) else member
    base = F.substring_index(m, "/", -1)
    is_street = m.endswith(suffix) & ~m.endswith("/")
    return F.when(is_street, F.substring(base, F.lit(1), F.length(base) - F.lit(len(suffix))))


def street_lines_only(lines: DataFrame, suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """Rows of street-file members, labelled with source_month."""
    return (lines.withColumn("source_month", street_file_month("member", suffix))
            .where(F.col("source_month").isNotNull() & F.col("line_no").isNotNull()))


def number_nonblank(lines: DataFrame, keys: list[str] = FILE_KEYS) -> DataFrame:
    """Keep non-blank lines and renumber them 0, 1, ... within each file.

    The position of a line is the count of non-blank lines before it. It is
    computed from per-block counts (blocks of LINE_BLOCK physical lines) with a
    running sum over the small per-block table, plus a row number inside the
    block, so the work spreads over many tasks even for one very large file.
    """
    blk = F.floor(F.col("line_no") / LINE_BLOCK).cast("long").alias("_blk")
    nonblank = lines.where(~is_blank("line")).withColumn("_blk", blk)
    per_block = nonblank.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w_files = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("_before", F.coalesce(F.sum("_n").over(w_files), F.lit(0))).drop("_n")
    w_block = Window.partitionBy(*keys, "_blk").orderBy("line_no")
    numbered = nonblank.withColumn("_rn", F.row_number().over(w_block))
    return (numbered.join(per_block, [*keys, "_blk"])
            .withColumn("line_no", (F.col("_before") + F.col("_rn") - 1).cast("int"))
            .drop("_blk", "_before", "_rn"))


def extract_street_lines(lines: DataFrame, suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """Every non-blank line of every street file in every archive, labelled
    with the file's month; line_no is the position among non-blank lines."""
    street = street_lines_only(lines, suffix).select("archive", "member", "source_month", "line_no", "line")
    return number_nonblank(street).select("archive", "member", "source_month", "line_no", "line")


def street_files(lines: DataFrame, suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """One row per street file: archive, member, published_at, source_month."""
    return (lines.where(F.col("member").endswith(suffix) & ~F.col("member").endswith("/"))
            .groupBy("archive", "member", "published_at").agg(F.lit(1).alias("_one"))
            .withColumn("source_month", street_file_month("member", suffix)).drop("_one"))


def ranked_issues(files: DataFrame) -> DataFrame:
    """Files ranked per month: issue 1 is the latest-published archive's file
    (ties: greater archive name, then greater member)."""
    w = Window.partitionBy("source_month").orderBy(
        F.col("published_at").desc(), F.col("archive").desc(), F.col("member").desc())
    return files.withColumn("issue", F.row_number().over(w))


def latest_issue_files(lines: DataFrame, suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """The file each month is loaded from: its latest issue."""
    return ranked_issues(street_files(lines, suffix)).where("issue = 1").drop("issue")


def month_file_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Non-blank, renumbered lines of the given files (archive, member,
    source_month); the file table is small and broadcast when its size allows."""
    chosen = broadcast_if_small(files.select("archive", "member", "source_month"))
    picked = lines.select("archive", "member", "line_no", "line").join(chosen, FILE_KEYS)
    return number_nonblank(picked.where(F.col("line_no").isNotNull()))


def latest_month_lines(lines: DataFrame, months: DataFrame | None = None,
                       suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """Non-blank lines of each month's latest-issue file, optionally only for
    the months listed in ``months`` (a one-column source_month table)."""
    files = latest_issue_files(lines, suffix)
    if months is not None:
        files = files.join(broadcast_if_small(months.select("source_month").distinct()), "source_month")
    return month_file_lines(lines, files)
