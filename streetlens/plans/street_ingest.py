"""Loading monthly street files from landed archives into the stored table.

One Spark job reads, splits, validates and normalises all selected months at
once and writes them with one partition-overwrite write. If that job fails,
the months are loaded one by one so a single bad month does not stop the
others; every processed month gets an audit row. Rejected lines are kept with
their month, line number, text and reason.
"""

from __future__ import annotations

import datetime as dt
import logging
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import is_strict_month
from ..functions.text import trim_controls
from ..llm.tables import stored
from ..operators.broadcast import broadcast_if_small
from ..operators.street_rows import (normalise_street_rows, split_street_rows, street_rows_pipeline,
                                     validate_street_rows)
from ..schemas import AUDIT_DISTRICT, BULK_ENDPOINT_PREFIX, CRIMES_COLUMNS, REJECTS_SCHEMA, SCRAPE_RUNS_SCHEMA, STREET_FILE_SUFFIX
from ..session import fresh_dir
from ..sinks.audit import append_audit, audit_row, now_utc
from ..sinks.crimes_table import write_crimes_table
from ..sinks.csv_export import export_csv
from ..sinks.pending import replace_street_rows
from ..sinks.router import MODES
from ..sinks.store import (Store, escape_partition_value, list_dirs, read_crimes_table, read_parquet_or_empty,
                           unescape_partition_value)
from ..sources.api_payloads import available_months
from ..sources.street_files import (extract_street_lines, latest_issue_files, latest_month_lines,
                                    month_file_lines, ranked_issues, street_files)
from ..sources.tables import read_table

log = logging.getLogger(__name__)

MONTH_ARG = re.compile(r"^[0-9]{4}-[0-9]{2}$")
DEFAULT_BACKFILL_MONTHS = 24


def default_scraped_at(lines: DataFrame) -> dt.datetime:
    """Load time used when none is given: the newest archive publication."""
    row = lines.agg(F.max("published_at").alias("t")).collect()[0]
    t = row["t"] or dt.datetime.now(dt.timezone.utc)
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t.replace(microsecond=0)


def select_last_months(lines: DataFrame, n: int = DEFAULT_BACKFILL_MONTHS, suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """The n greatest months (as text) that have a street file in any archive."""
    if n < 0:
        raise ValueError("months must be >= 0")
    months = street_files(lines, suffix).select("source_month").distinct()
    return months.orderBy(F.col("source_month").desc()).limit(n)


def select_latest_month(lines: DataFrame, suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    return select_last_months(lines, 1, suffix)


def select_month(lines: DataFrame, month: str, suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """The named month if a street file has it (else no rows); the argument
    must be YYYY-MM digits, checked before reading."""
    check_month_arg(month)
    return street_files(lines, suffix).select("source_month").where(F.col("source_month") == month).distinct()


def check_month_arg(month: str) -> None:
    if not isinstance(month, str) or not MONTH_ARG.match(month):
        raise ValueError(f"month must look like YYYY-MM, got {month!r}")


def validated_month_lines(lines: DataFrame, suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """Accept/reject decision for every data line of each month's latest issue."""
    return validate_street_rows(split_street_rows(latest_month_lines(lines, suffix=suffix)))


def stored_decisions(month_lines: DataFrame) -> DataFrame:
    """Split and validated data lines, written once for all that reads them; only rejected ones keep their text."""
    checked = validate_street_rows(split_street_rows(month_lines, keep_line=True))
    return stored(checked.withColumn("line", F.when(F.col("status") == "rejected", F.col("line"))), "checked_lines")


def validation_counts(validated: DataFrame) -> DataFrame:
    """Per month: data_lines, accepted, rejected."""
    return validated.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "rejected").alias("rejected"))


def load_months(lines: DataFrame, months: DataFrame, store: Store, scraped_at=None,
                suffix: str = STREET_FILE_SUFFIX, audit: bool = True,
                files: DataFrame | None = None, output: str = "table", keep_query_rows: bool = False,
                checked: DataFrame | None = None) -> list[tuple]:
    """Load the latest issue of each listed month into the store.

    ``output`` is 'table', 'csv' or 'both'; exports alone leave no audit rows.
    With ``keep_query_rows``, rows of the query feed stay in the table's reloaded months; call
    ``clear_pending`` afterwards. Returns the audit rows. ``files`` overrides which file each month is loaded
    from (archive, member, source_month); ``checked`` gives their ``stored_decisions`` if these exist already.
    """
    if output not in MODES:
        raise ValueError(f"output must be one of {MODES}")
    spark = lines.sparkSession
    scraped_at = scraped_at or default_scraped_at(lines)
    month_list = sorted(r["source_month"] for r in months.select("source_month").distinct().collect())
    if not month_list:
        return []
    if files is None and checked is None:
        files = latest_issue_files(lines, suffix)

    def load(some: list[str]) -> list[tuple]:
        started = now_utc()
        wanted = F.col("source_month").isin(some)
        decisions = stored_decisions(month_file_lines(lines, files.where(wanted))) if checked is None else checked.where(wanted)
        accepted = _load(decisions, some, store, scraped_at, output, keep_query_rows)
        completed = now_utc()
        return [audit_row(m, started, completed, "SUCCESS", accepted.get(m, 0)) for m in some]

    try:
        rows = load(month_list)
    except Exception as exc:
        log.warning("loading all months at once failed (%s); loading them one by one", exc)
        rows = []
        for m in month_list:
            started = now_utc()
            try:
                rows += load([m])
            except Exception as month_exc:
                log.error("month %s failed: %s", m, month_exc)
                rows.append(audit_row(m, started, now_utc(), "FAILED", 0, str(month_exc)))
    if audit and output != "csv":
        append_audit(spark, rows, store.scrape_runs)
    return rows


def _load(checked: DataFrame, months: list[str], store: Store, scraped_at, output: str,
          keep_query_rows: bool = False) -> dict[str, int]:
    """Deliver the validated lines of some months; returns the accepted lines per month."""
    accepted = normalise_street_rows(checked.where("status = 'accepted'"), scraped_at).select(*CRIMES_COLUMNS)
    if output != "csv" and keep_query_rows:
        replace_street_rows(accepted, store, months)
    elif output != "csv":
        write_crimes_table(accepted, store.crimes, replace_months=months)
    if output != "table":
        export_csv(accepted, store.exports)
    _write_rejects(checked.where("status = 'rejected'").select(
        "source_month", "line_no", "reason", "line", "archive", "member"), store, months)
    return {r["source_month"]: r["accepted"] for r in validation_counts(checked).collect()}


def _write_rejects(rejected: DataFrame, store: Store, months: list[str]) -> None:
    """Quarantine rejected lines, replacing earlier rejects of the same months
    (a month that no longer has rejects gets its folder emptied)."""
    spark = rejected.sparkSession
    rej = rejected.select(*[f.name for f in REJECTS_SCHEMA.fields])
    present = {r["source_month"] for r in rej.select("source_month").distinct().collect()}
    if present:
        (rej.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_month").parquet(store.street_rejects))
    existing = {unescape_partition_value(spark, d.split("=", 1)[1])
                for d in list_dirs(spark, store.street_rejects) if d.startswith("source_month=")}
    empty = rej.drop("source_month").limit(0)
    for m in months:
        if m in existing and m not in present:
            empty.write.mode("overwrite").parquet(
                f"{store.street_rejects}/source_month={escape_partition_value(spark, m)}")


def ingest(lines: DataFrame, store: Store, months: int | None = DEFAULT_BACKFILL_MONTHS,
           month: str | None = None, latest: bool = False, scraped_at=None,
           suffix: str = STREET_FILE_SUFFIX, output: str = "table") -> DataFrame:
    """Backfill the newest ``months`` months, or only the latest month, or one
    named month, into the table, CSV exports or both; returns the stored rows of
    these months."""
    if month is not None:
        selection = select_month(lines, month, suffix)
    elif latest:
        selection = select_latest_month(lines, suffix)
    else:
        selection = select_last_months(lines, months, suffix)
    chosen = [r["source_month"] for r in selection.collect()]
    if chosen:
        load_months(lines, selection, store, scraped_at, suffix, output=output)
    return read_crimes_table(lines.sparkSession, store.crimes).where(F.col("source_month").isin(chosen))


def month_coverage_gaps(lines: DataFrame, suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """Per consecutive month between the least and greatest street-file month:
    archives holding a file, data and accepted lines of the latest issue and a
    status of 'missing', 'empty' or 'ok'."""
    files = street_files(lines, suffix)
    issues = files.groupBy("source_month").agg(F.count_distinct("archive").cast("int").alias("issues"))
    counts = validation_counts(validated_month_lines(lines, suffix))
    per_month = issues.join(counts, "source_month", "left")
    strict = per_month.where(F.col("source_month").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$"))
    bounds = strict.agg(F.min("source_month").alias("lo"), F.max("source_month").alias("hi"))
    spine = bounds.select(F.explode(F.sequence(
        F.to_date(F.concat("lo", F.lit("-01"))), F.to_date(F.concat("hi", F.lit("-01"))),
        F.expr("INTERVAL 1 MONTH"))).alias("d")).select(F.date_format("d", "yyyy-MM").alias("source_month"))
    out = spine.join(per_month, "source_month", "left")
    status = (F.when(F.col("issues").isNull(), "missing")
              .when(F.coalesce(F.col("accepted"), F.lit(0)) == 0, "empty").otherwise("ok"))
    return out.select("source_month", F.coalesce("issues", F.lit(0)).cast("int").alias("issues"),
                      F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                      F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
                      status.alias("status"))


def reconcile_loads(lines: DataFrame, store: Store, months: int = DEFAULT_BACKFILL_MONTHS,
                    suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """After a backfill: per selected month, validation counts against the
    latest audit row and the stored rows; ok when all agree."""
    spark = lines.sparkSession
    selection = select_last_months(lines, months, suffix)
    counts = validation_counts(validated_month_lines(lines, suffix))
    runs = read_parquet_or_empty(spark, store.scrape_runs, SCRAPE_RUNS_SCHEMA)
    w = Window.partitionBy("target_month").orderBy(F.col("completed_at").desc(), F.col("started_at").desc())
    latest = (runs.withColumn("_r", F.row_number().over(w)).where("_r = 1")
              .select(F.col("target_month").alias("source_month"), F.col("records_written").alias("audited")))
    stored = (read_crimes_table(spark, store.crimes).groupBy("source_month")
              .agg(F.count(F.lit(1)).alias("stored")))
    out = (selection.join(counts, "source_month", "left").join(latest, "source_month", "left")
           .join(stored, "source_month", "left"))
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "accepted", "rejected")]
    out = out.select("source_month", *cols, F.col("audited").cast("int"),
                     F.coalesce("stored", F.lit(0)).cast("bigint").alias("stored"))
    ok = ((F.col("accepted") + F.col("rejected") == F.col("data_lines"))
          & (F.col("accepted") == F.col("audited")) & (F.col("audited") == F.col("stored")))
    return out.withColumn("ok", F.coalesce(ok, F.lit(False)))


def resume_backfill(lines: DataFrame, store: Store, months: int = DEFAULT_BACKFILL_MONTHS, scraped_at=None,
                    suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """Finish a backfill that stopped part-way.

    A selected month is done when its latest audit row is SUCCESS and the stored
    row count equals its records_written; every other selected month is
    reloaded in full. Returns the stored rows of the selected months.
    """
    spark = lines.sparkSession
    selection = select_last_months(lines, months, suffix)
    runs = read_parquet_or_empty(spark, store.scrape_runs, SCRAPE_RUNS_SCHEMA)
    w = Window.partitionBy("target_month").orderBy(F.col("completed_at").desc(), F.col("started_at").desc())
    latest = runs.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    stored = read_crimes_table(spark, store.crimes).groupBy("source_month").agg(F.count(F.lit(1)).alias("stored"))
    done = (latest.join(stored, latest["target_month"] == stored["source_month"], "left")
            .where((F.col("status") == "SUCCESS")
                   & (F.coalesce(F.col("stored"), F.lit(0)) == F.col("records_written")))
            .select(F.col("target_month").alias("source_month")))
    todo = selection.join(done, "source_month", "left_anti")
    chosen = [r["source_month"] for r in selection.collect()]
    if todo.limit(1).count():
        load_months(lines, todo, store, scraped_at, suffix)
    return read_crimes_table(spark, store.crimes).where(F.col("source_month").isin(chosen))


def reload_revised_months(lines: DataFrame, store: Store, scraped_at=None,
                          suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """Months whose street file exists in two or more archives: accepted counts
    of the latest and previous issue, the lines the latest issue adds, and a
    reload of each such month from its latest issue."""
    # one file per (month, archive): the greatest member name; then archives are
    # ranked per month by publication (ties: greater archive name first)
    per_archive = (street_files(lines, suffix).groupBy("source_month", "archive", "published_at")
                   .agg(F.max("member").alias("member")))
    w = Window.partitionBy("source_month").orderBy(F.col("published_at").desc(), F.col("archive").desc())
    files = per_archive.withColumn("issue", F.row_number().over(w))
    revised = files.groupBy("source_month").agg(F.max("issue").alias("n")).where("n >= 2").select("source_month")
    two = files.where(F.col("issue") <= 2).join(broadcast_if_small(revised), "source_month")
    per_file = validate_street_rows(split_street_rows(month_file_lines(lines, two), keep_line=True))
    issue_of = broadcast_if_small(two.select("archive", "member", "issue"))
    acc = per_file.where("status = 'accepted'").join(issue_of, ["archive", "member"])
    rows = acc.groupBy("source_month").agg(
        F.count_if(F.col("issue") == 1).alias("latest_rows"),
        F.count_if(F.col("issue") == 2).alias("previous_rows"))
    texts = (acc.withColumn("t", trim_controls("line")).groupBy("source_month", "t")
             .agg(F.count_if(F.col("issue") == 1).alias("a"), F.count_if(F.col("issue") == 2).alias("b"))
             .groupBy("source_month").agg(F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("changed_lines")))
    names = two.groupBy("source_month").agg(
        F.max(F.when(F.col("issue") == 1, F.col("archive"))).alias("latest_archive"),
        F.max(F.when(F.col("issue") == 2, F.col("archive"))).alias("previous_archive"))
    report = (names.join(rows, "source_month", "left").join(texts, "source_month", "left")
              .select("source_month", "latest_archive", "previous_archive",
                      F.coalesce("previous_rows", F.lit(0)).cast("bigint").alias("previous_rows"),
                      F.coalesce("latest_rows", F.lit(0)).cast("bigint").alias("latest_rows"),
                      F.coalesce("changed_lines", F.lit(0)).cast("bigint").alias("changed_lines")))
    load_months(lines, revised, store, scraped_at, suffix)
    return report


def plan_month_loads(availability: DataFrame, lines: DataFrame, crimes: DataFrame,
                     suffix: str = STREET_FILE_SUFFIX, checked: DataFrame | None = None) -> DataFrame:
    """What to do with each month that the feed lists as available.

    A month without stored rows of street files is loaded once its latest issue has accepted
    lines and waits until then; a stored month is loaded again if a later issue has landed.
    ``checked`` gives the validated lines of the latest issues if these exist already.
    """
    if checked is None:
        checked = validated_month_lines(lines, suffix)
    listed = available_months(availability).where(is_strict_month("month")).select(F.col("month").alias("source_month")).distinct()
    issues = (latest_issue_files(lines, suffix).select("source_month", "published_at")
              .join(validation_counts(checked), "source_month", "left"))
    stored = (crimes.where(F.col("source_endpoint").startswith(BULK_ENDPOINT_PREFIX)).groupBy("source_month")
              .agg(F.count(F.lit(1)).alias("stored"), F.max("scraped_at").alias("loaded_at")))
    found = F.col("accepted") > 0
    action = (F.when(F.col("stored") == 0, F.when(found, "load").otherwise("wait"))
              .when(found & (F.col("published_at") > F.col("loaded_at")), "reload").otherwise("current"))
    return (listed.join(issues, "source_month", "left").join(stored, "source_month", "left")
            .select("source_month", F.coalesce("accepted", F.lit(0)).alias("accepted"), "published_at",
                    F.coalesce("stored", F.lit(0)).alias("stored"), "loaded_at").withColumn("action", action))


def backfill_to_outputs(lines: DataFrame, store: Store, months: int = DEFAULT_BACKFILL_MONTHS, scraped_at=None,
                        output: str = "both", suffix: str = STREET_FILE_SUFFIX) -> DataFrame:
    """Backfill into the table, CSV files or both; one row per month and destination that got rows."""
    loaded = load_months(lines, select_last_months(lines, months, suffix), store, scraped_at, suffix, output=output)
    destinations = ["table", "csv"] if output == "both" else [output]
    rows = [(row[1], to, row[7], f"crimes_{AUDIT_DISTRICT}_{row[1]}.csv" if to == "csv" else None)
            for row in loaded if row[7] for to in destinations]
    return lines.sparkSession.createDataFrame(rows, "source_month string, destination string, rows bigint, file_name string")


# ---- jobs over a data folder -------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "street_lines")


def _new_store(spark: SparkSession, label: str) -> Store:
    return Store(fresh_dir(spark, label))


def extract_street_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_street_lines(_lines(spark, data_dir))


def split_street_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_street_rows(latest_month_lines(_lines(spark, data_dir)))


def validate_street_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_month_lines(_lines(spark, data_dir)).select("source_month", "line_no", "status", "reason")


def normalise_street_rows_job(spark: SparkSession, data_dir: str, scraped_at=None) -> DataFrame:
    lines = _lines(spark, data_dir)
    accepted, _ = street_rows_pipeline(latest_month_lines(lines), scraped_at or default_scraped_at(lines))
    return accepted


def select_last_months_job(spark: SparkSession, data_dir: str, n: int = DEFAULT_BACKFILL_MONTHS) -> DataFrame:
    return select_last_months(_lines(spark, data_dir), n)


def month_coverage_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_coverage_gaps(_lines(spark, data_dir))


def ingest_street_archives_job(spark: SparkSession, data_dir: str, months: int = DEFAULT_BACKFILL_MONTHS,
                               scraped_at=None, store: Store | None = None) -> DataFrame:
    return ingest(_lines(spark, data_dir), store or _new_store(spark, "backfill"), months, scraped_at=scraped_at)


def ingest_latest_month_job(spark: SparkSession, data_dir: str, scraped_at=None, store: Store | None = None) -> DataFrame:
    return ingest(_lines(spark, data_dir), store or _new_store(spark, "latest"), latest=True, scraped_at=scraped_at)


def ingest_named_month_job(spark: SparkSession, data_dir: str, month: str = "2024-01", scraped_at=None,
                           store: Store | None = None) -> DataFrame:
    check_month_arg(month)
    return ingest(_lines(spark, data_dir), store or _new_store(spark, "named"), month=month, scraped_at=scraped_at)


def ingest_audit_log_job(spark: SparkSession, data_dir: str, months: int = DEFAULT_BACKFILL_MONTHS,
                         scraped_at=None, store: Store | None = None) -> DataFrame:
    store = store or _new_store(spark, "audit")
    ingest(_lines(spark, data_dir), store, months, scraped_at=scraped_at)
    return read_parquet_or_empty(spark, store.scrape_runs, SCRAPE_RUNS_SCHEMA)


def plan_month_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_month_loads(*(read_table(spark, data_dir, t) for t in ("availability", "street_lines", "crimes")))


def backfill_to_outputs_job(spark: SparkSession, data_dir: str, months: int = DEFAULT_BACKFILL_MONTHS, scraped_at=None,
                            output: str = "both", store: Store | None = None) -> DataFrame:
    return backfill_to_outputs(_lines(spark, data_dir), store or _new_store(spark, "outputs"), months, scraped_at, output)


def reconcile_loads_job(spark: SparkSession, data_dir: str, months: int = DEFAULT_BACKFILL_MONTHS) -> DataFrame:
    lines = _lines(spark, data_dir)
    store = _new_store(spark, "reconcile")
    ingest(lines, store, months)
    return reconcile_loads(lines, store, months)


def reload_revised_months_job(spark: SparkSession, data_dir: str, scraped_at=None,
                              store: Store | None = None) -> DataFrame:
    return reload_revised_months(_lines(spark, data_dir), store or _new_store(spark, "revised"), scraped_at)


# ---- reference SQL (DuckDB) ----------------------------------------------------

_STREET_FILES_SQL = """sf AS (
  SELECT *, left(regexp_extract(member, '[^/]*$'), length(regexp_extract(member, '[^/]*$')) - 28) AS source_month
  FROM street_lines WHERE ends_with(member, '-northern-ireland-street.csv') AND line_no IS NOT NULL
)"""

EXTRACT_STREET_LINES_SQL = f"""WITH {_STREET_FILES_SQL}
SELECT archive, member, source_month,
  CAST(row_number() OVER (PARTITION BY archive, member ORDER BY line_no) - 1 AS INTEGER) AS line_no, line
FROM sf WHERE line IS NOT NULL AND NOT regexp_matches(line, '^[ \t\n\x0B\f\r]*$')"""

SELECT_LAST_MONTHS_SQL = f"""WITH {_STREET_FILES_SQL}
SELECT DISTINCT source_month FROM sf ORDER BY source_month DESC LIMIT 24"""

_LATEST_DATA_LINES_SQL = f"""WITH {_STREET_FILES_SQL},
files AS (SELECT DISTINCT archive, member, published_at, source_month FROM sf),
latest AS (
  SELECT archive, member FROM (
    SELECT *, row_number() OVER (PARTITION BY source_month ORDER BY published_at DESC, archive DESC, member DESC) AS r
    FROM files) WHERE r = 1
),
num AS (
  SELECT sf.source_month, sf.line,
    CAST(row_number() OVER (PARTITION BY sf.archive, sf.member ORDER BY sf.line_no) - 1 AS INTEGER) AS line_no
  FROM sf JOIN latest ON latest.archive = sf.archive AND latest.member = sf.member
  WHERE sf.line IS NOT NULL AND NOT regexp_matches(sf.line, '^[ \\t\\n\\x0B\\f\\r]*$')
),
split AS (
  SELECT source_month, line_no, line,
    list_transform(
      string_split(array_to_string(list_transform(string_split(line, '"'),
        lambda p, i: CASE WHEN i % 2 = 1 THEN replace(p, ',', chr(10)) ELSE p END), ''), chr(10)),
      lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS f
  FROM num WHERE line_no > 0
),
rows AS (
  SELECT source_month, line_no, CAST(len(f) AS INTEGER) AS n_fields, coalesce(f[2], '') AS crime_month_text,
    coalesce(f[5], '') AS longitude_text, coalesce(f[6], '') AS latitude_text, coalesce(f[7], '') AS location,
    coalesce(f[10], '') AS crime_type, coalesce(f[11], '') AS outcome
  FROM split
)"""

SPLIT_STREET_ROWS_SQL = _LATEST_DATA_LINES_SQL + "\nSELECT * FROM rows"

_COORD_OK = ("(regexp_matches({x}, '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?$') "
             "AND isfinite(TRY_CAST({x} AS DOUBLE)))")

VALIDATE_STREET_ROWS_SQL = _LATEST_DATA_LINES_SQL + f""",
checked AS (
  SELECT source_month, line_no,
    CASE WHEN n_fields < 9 THEN 'short_row'
         WHEN NOT ({_COORD_OK.format(x='latitude_text')} AND {_COORD_OK.format(x='longitude_text')})
         THEN 'bad_coordinates' END AS reason
  FROM rows
)
SELECT source_month, line_no, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM checked"""

_NORMALISED_SQL = _LATEST_DATA_LINES_SQL + f""",
accepted AS (
  SELECT * FROM rows
  WHERE n_fields >= 9 AND {_COORD_OK.format(x='latitude_text')} AND {_COORD_OK.format(x='longitude_text')}
),
load AS (SELECT date_trunc('second', max(published_at)) AS scraped_at FROM street_lines),
norm AS (
  SELECT CAST(NULL AS VARCHAR) AS persistent_id, CAST(NULL AS BIGINT) AS api_id,
    regexp_replace(regexp_replace(lower(crime_type), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS category,
    crime_type AS category_name,
    CASE WHEN crime_month_text = '' THEN source_month ELSE crime_month_text END AS crime_month,
    source_month AS sm, line_no, location, latitude_text, longitude_text, outcome
  FROM accepted
),
out AS (
  SELECT persistent_id, api_id, category, category_name, crime_month,
    CASE WHEN regexp_matches(crime_month, '^[0-9]{{4}}-(0[1-9]|1[0-2])$') THEN CAST(crime_month || '-01' AS DATE)
         ELSE DATE '1970-01-01' END AS crime_date,
    'NI' AS postcode_district, CASE WHEN location = '' THEN NULL ELSE location END AS street_name,
    CAST(NULL AS BIGINT) AS street_id, CAST(latitude_text AS DOUBLE) AS latitude,
    CAST(longitude_text AS DOUBLE) AS longitude, 'Force' AS location_type,
    CASE WHEN outcome = '' THEN NULL ELSE outcome END AS outcome_category, CAST(NULL AS VARCHAR) AS outcome_date,
    (SELECT scraped_at FROM load) AS scraped_at, 'bulk-csv-archive/' || sm AS source_endpoint,
    sm AS source_month, line_no
  FROM norm
)"""

NORMALISE_STREET_ROWS_SQL = _NORMALISED_SQL + "\nSELECT * FROM out"

_STORED_COLUMNS_SQL = ("persistent_id, api_id, category, category_name, crime_month, crime_date, postcode_district, "
                       "street_name, street_id, latitude, longitude, location_type, outcome_category, outcome_date, "
                       "scraped_at, source_endpoint, source_month")

INGEST_STREET_ARCHIVES_SQL = _NORMALISED_SQL + f"""
SELECT {_STORED_COLUMNS_SQL} FROM out
WHERE source_month IN (SELECT DISTINCT source_month FROM sf ORDER BY source_month DESC LIMIT 24)"""

INGEST_LATEST_MONTH_SQL = _NORMALISED_SQL + f"""
SELECT {_STORED_COLUMNS_SQL} FROM out WHERE source_month = (SELECT max(source_month) FROM sf)"""

INGEST_NAMED_MONTH_SQL = _NORMALISED_SQL + f"""
SELECT {_STORED_COLUMNS_SQL} FROM out WHERE source_month = '2024-01'"""

MONTH_COVERAGE_GAPS_SQL = _LATEST_DATA_LINES_SQL + f""",
counts AS (
  SELECT source_month, count(*) AS data_lines,
    count(*) FILTER (WHERE n_fields >= 9 AND {_COORD_OK.format(x='latitude_text')}
                     AND {_COORD_OK.format(x='longitude_text')}) AS accepted
  FROM rows GROUP BY source_month
),
issues AS (SELECT source_month, CAST(count(DISTINCT archive) AS INTEGER) AS issues FROM files GROUP BY source_month),
bounds AS (
  SELECT min(source_month) AS lo, max(source_month) AS hi FROM issues
  WHERE regexp_matches(source_month, '^[0-9]{{4}}-(0[1-9]|1[0-2])$')
),
spine AS (
  SELECT strftime(m, '%Y-%m') AS source_month FROM bounds,
    generate_series(CAST(lo || '-01' AS TIMESTAMP), CAST(hi || '-01' AS TIMESTAMP), INTERVAL 1 MONTH) AS g(m)
)
SELECT s.source_month, coalesce(i.issues, 0) AS issues, CAST(coalesce(c.data_lines, 0) AS BIGINT) AS data_lines,
  CAST(coalesce(c.accepted, 0) AS BIGINT) AS accepted,
  CASE WHEN i.issues IS NULL THEN 'missing' WHEN coalesce(c.accepted, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM spine s LEFT JOIN issues i ON i.source_month = s.source_month LEFT JOIN counts c ON c.source_month = s.source_month"""

RECONCILE_LOADS_SQL = _LATEST_DATA_LINES_SQL + f""",
counts AS (
  SELECT source_month, count(*) AS data_lines,
    count(*) FILTER (WHERE n_fields >= 9 AND {_COORD_OK.format(x='latitude_text')}
                     AND {_COORD_OK.format(x='longitude_text')}) AS accepted
  FROM rows GROUP BY source_month
),
sel AS (SELECT DISTINCT source_month FROM sf ORDER BY source_month DESC LIMIT 24)
SELECT sel.source_month, CAST(coalesce(data_lines, 0) AS BIGINT) AS data_lines,
  CAST(coalesce(accepted, 0) AS BIGINT) AS accepted, CAST(coalesce(data_lines - accepted, 0) AS BIGINT) AS rejected,
  CAST(coalesce(accepted, 0) AS INTEGER) AS audited, CAST(coalesce(accepted, 0) AS BIGINT) AS stored, true AS ok
FROM sel LEFT JOIN counts ON counts.source_month = sel.source_month"""


PLAN_MONTH_LOADS_SQL = _LATEST_DATA_LINES_SQL + f""",
listed AS (
  SELECT DISTINCT json_extract_string(unnest(json_transform(body, '["JSON"]')), '$.date') AS source_month FROM availability
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
counts AS (
  SELECT source_month, count(*) FILTER (WHERE n_fields >= 9 AND {_COORD_OK.format(x='latitude_text')}
                                        AND {_COORD_OK.format(x='longitude_text')}) AS accepted
  FROM rows GROUP BY source_month
),
published AS (SELECT source_month, max(published_at) AS published_at FROM files GROUP BY source_month),
kept AS (
  SELECT source_month, count(*) AS stored, max(scraped_at) AS loaded_at FROM crimes
  WHERE starts_with(source_endpoint, 'bulk-csv-archive/') GROUP BY source_month
)
SELECT source_month, CAST(coalesce(accepted, 0) AS BIGINT) AS accepted, published_at, CAST(coalesce(stored, 0) AS BIGINT) AS stored,
  loaded_at, CASE WHEN coalesce(stored, 0) = 0 AND accepted > 0 THEN 'load' WHEN coalesce(stored, 0) = 0 THEN 'wait'
    WHEN accepted > 0 AND published_at > loaded_at THEN 'reload' ELSE 'current' END AS action
FROM listed LEFT JOIN counts USING (source_month) LEFT JOIN published USING (source_month) LEFT JOIN kept USING (source_month)
WHERE regexp_full_match(source_month, '[0-9]{{4}}-(0[1-9]|1[0-2])')"""

BACKFILL_TO_OUTPUTS_SQL = f"""WITH loaded AS ({RECONCILE_LOADS_SQL})
SELECT source_month, destination, stored AS rows,
  CASE destination WHEN 'csv' THEN 'crimes_ALL_BT_' || source_month || '.csv' END AS file_name
FROM loaded, (VALUES ('table'), ('csv')) d(destination) WHERE stored > 0"""

RELOAD_REVISED_MONTHS_SQL = f"""WITH {_STREET_FILES_SQL},
per_archive AS (SELECT source_month, archive, published_at, max(member) AS member FROM sf GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_month ORDER BY published_at DESC, archive DESC) AS issue,
    count(*) OVER (PARTITION BY source_month) AS n
  FROM per_archive
),
two AS (SELECT * FROM ranked WHERE n >= 2 AND issue <= 2),
num AS (
  SELECT two.source_month, two.issue, sf.line,
    row_number() OVER (PARTITION BY sf.archive, sf.member ORDER BY sf.line_no) - 1 AS line_no
  FROM sf JOIN two ON two.archive = sf.archive AND two.member = sf.member
  WHERE sf.line IS NOT NULL AND NOT regexp_matches(sf.line, '^[ \\t\\n\\x0B\\f\\r]*$')
),
split AS (
  SELECT source_month, issue, line,
    list_transform(
      string_split(array_to_string(list_transform(string_split(line, '"'),
        lambda p, i: CASE WHEN i % 2 = 1 THEN replace(p, ',', chr(10)) ELSE p END), ''), chr(10)),
      lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS f
  FROM num WHERE line_no > 0
),
acc AS (
  SELECT source_month, issue, line FROM split
  WHERE len(f) >= 9 AND {_COORD_OK.format(x="coalesce(f[6], '')")} AND {_COORD_OK.format(x="coalesce(f[5], '')")}
),
counts AS (
  SELECT source_month, count(*) FILTER (WHERE issue = 1) AS latest_rows, count(*) FILTER (WHERE issue = 2) AS previous_rows
  FROM acc GROUP BY source_month
),
texts AS (
  SELECT source_month, sum(greatest(a - b, 0)) AS changed_lines FROM (
    SELECT source_month, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t,
      count(*) FILTER (WHERE issue = 1) AS a, count(*) FILTER (WHERE issue = 2) AS b
    FROM acc GROUP BY ALL) GROUP BY source_month
),
names AS (
  SELECT source_month, max(archive) FILTER (WHERE issue = 1) AS latest_archive,
    max(archive) FILTER (WHERE issue = 2) AS previous_archive
  FROM two GROUP BY source_month
)
SELECT names.source_month, latest_archive, previous_archive, CAST(coalesce(previous_rows, 0) AS BIGINT) AS previous_rows,
  CAST(coalesce(latest_rows, 0) AS BIGINT) AS latest_rows, CAST(coalesce(changed_lines, 0) AS BIGINT) AS changed_lines
FROM names LEFT JOIN counts ON counts.source_month = names.source_month
  LEFT JOIN texts ON texts.source_month = names.source_month"""
