"""Split, validate and normalise data lines of monthly street files.

Field rule of the feed: a comma separates fields exactly when an even number
of '"' characters precede it in the line; afterwards every '"' is removed and
characters U+0000 to U+0020 are trimmed from both ends of each field. Records
never span lines, so a line break can serve as the internal field separator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start_or_epoch
from ..functions.numbers import DECIMAL_TEXT, is_finite
from ..functions.text import blank_to_null, slug, trim_controls
from ..schemas import BULK_DISTRICT, BULK_ENDPOINT_PREFIX, BULK_LOCATION_TYPE

# Positions (0-based) of the fields the loader reads, in a 12-field layout:
# Crime ID, Month, Reported by, Falls within, Longitude, Latitude, Location,
# LSOA code, LSOA name, Crime type, Last outcome category, Context.
MONTH_FIELD, LONGITUDE_FIELD, LATITUDE_FIELD, LOCATION_FIELD = 1, 4, 5, 6
CRIME_TYPE_FIELD, OUTCOME_FIELD = 9, 10
MIN_FIELDS = 9


def split_fields(line: Column) -> Column:
    """Array of the line's fields under the feed's quoting rule."""
    pieces = F.split(line, '"', -1)
    marked = F.transform(pieces, lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit("\n"))).otherwise(p))
    separated = F.when(F.contains(line, F.lit('"')), F.array_join(marked, "")).otherwise(F.replace(line, F.lit(","), F.lit("\n")))
    return F.transform(F.split(separated, "\n", -1), trim_controls)


def field(fields: Column, i: int) -> Column:
    """Field i, or '' when the line has fewer fields."""
    return F.coalesce(F.get(fields, i), F.lit(""))


def split_street_rows(month_lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """One row per data line (not the header, position 0) with the six fields
    the loader uses and the field count."""
    data = month_lines.where(F.col("line_no") > 0).withColumn("_f", split_fields(F.col("line")))
    cols = [
        "source_month", "line_no",
        F.size("_f").alias("n_fields"),
        field(F.col("_f"), MONTH_FIELD).alias("crime_month_text"),
        field(F.col("_f"), LONGITUDE_FIELD).alias("longitude_text"),
        field(F.col("_f"), LATITUDE_FIELD).alias("latitude_text"),
        field(F.col("_f"), LOCATION_FIELD).alias("location"),
        field(F.col("_f"), CRIME_TYPE_FIELD).alias("crime_type"),
        field(F.col("_f"), OUTCOME_FIELD).alias("outcome"),
    ]
    if keep_line:
        cols += ["line", "archive", "member"]
    return data.select(*cols)


def _coordinate_ok(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT) & is_finite(text.try_cast("double"))


def validate_street_rows(split_rows: DataFrame) -> DataFrame:
    """Add status ('accepted' or 'rejected') and reason ('short_row' for fewer
    than 9 fields, else 'bad_coordinates' when latitude or longitude is not a
    finite decimal number; NULL for accepted rows)."""
    reason = (F.when(F.col("n_fields") < MIN_FIELDS, F.lit("short_row"))
              .when(~(_coordinate_ok(F.col("latitude_text")) & _coordinate_ok(F.col("longitude_text"))),
                    F.lit("bad_coordinates")))
    return (split_rows.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")))


def normalise_street_rows(accepted: DataFrame, scraped_at) -> DataFrame:
    """Stored-table columns for accepted street rows (plus line_no)."""
    month = F.col("source_month")
    crime_month = F.when(F.col("crime_month_text") == "", month).otherwise(F.col("crime_month_text"))
    ts = scraped_at if isinstance(scraped_at, Column) else F.lit(scraped_at).cast("timestamp")
    out = accepted.select(
        F.lit(None).cast("string").alias("persistent_id"),
        F.lit(None).cast("bigint").alias("api_id"),
        slug(F.col("crime_type")).alias("category"),
        F.col("crime_type").alias("category_name"),
        crime_month.alias("crime_month"),
        month_start_or_epoch(crime_month).alias("crime_date"),
        F.lit(BULK_DISTRICT).alias("postcode_district"),
        blank_to_null(F.col("location")).alias("street_name"),
        F.lit(None).cast("bigint").alias("street_id"),
        F.col("latitude_text").cast("double").alias("latitude"),
        F.col("longitude_text").cast("double").alias("longitude"),
        F.lit(BULK_LOCATION_TYPE).alias("location_type"),
        blank_to_null(F.col("outcome")).alias("outcome_category"),
        F.lit(None).cast("string").alias("outcome_date"),
        F.date_trunc("second", ts).alias("scraped_at"),
        F.concat(F.lit(BULK_ENDPOINT_PREFIX), month).alias("source_endpoint"),
        month.alias("source_month"),
        F.col("line_no"),
    )
    return out


def street_rows_pipeline(month_lines: DataFrame, scraped_at) -> tuple[DataFrame, DataFrame]:
    """(normalised accepted rows, rejected rows with reason and text)."""
    checked = validate_street_rows(split_street_rows(month_lines, keep_line=True))
    accepted = normalise_street_rows(checked.where("status = 'accepted'"), scraped_at)
    rejected = checked.where("status = 'rejected'").select(
        "source_month", "line_no", "reason", "line", "archive", "member")
    return accepted, rejected
