"""Clean a corpus of documents and pack it for training, one written table per stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streetlens.llm.bound_packing import pack_documents
from streetlens.llm.column_suffix_dedup import without_repeats
from streetlens.llm.host_quality import keep_good_documents
from streetlens.llm.language_id import keep_known_languages
from streetlens.llm.minmax_dedup import keep_one_of_each
from streetlens.llm.tables import listed_tables, remove_tables, stored
from streetlens.sources.tables import read_table

ROWS_TO_PYTHON = 1_000

_earlier_tables: list[str] = []


def run_stage(spark: SparkSession, docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage and remove the intermediate tables of the stage before, but for those that ``docs`` reads.

    Texts can be long, so fewer rows than usual go to Python at once; this bounds an executor's memory.
    """
    global _earlier_tables
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_TO_PYTHON)
    remove_tables(_earlier_tables, still_read=docs)
    with listed_tables() as _earlier_tables:
        return stage(docs)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return run_stage(spark, docs, keep_good_documents)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return run_stage(spark, docs, keep_known_languages)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return run_stage(spark, docs, keep_one_of_each)


def repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return run_stage(spark, docs, without_repeats)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return run_stage(spark, docs, pack_documents)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("repeated_strings", repeated_strings),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of text that the stages keep, with its place in a packed sequence.

    Each stage reads all that its predecessor has written in the shared working folder. Null or
    empty texts fail the quality rules; an empty table gives no pieces. The session keeps the
    smaller number of rows that are sent to Python at once.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
