"""Declared schemas. Every reader passes one of these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The stored incident table, in table order; source_month is the partition key
# that ties each row to the monthly file or request it was loaded from.
CRIMES_DDL = (
    "persistent_id STRING, api_id BIGINT, category STRING, category_name STRING, "
    "crime_month STRING, crime_date DATE, postcode_district STRING, street_name STRING, "
    "street_id BIGINT, latitude DOUBLE, longitude DOUBLE, location_type STRING, "
    "outcome_category STRING, outcome_date STRING, scraped_at TIMESTAMP, "
    "source_endpoint STRING, source_month STRING"
)
_S, _L, _I, _D, _F, _TS = (T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.DoubleType(),
                           T.TimestampType())


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CRIMES_SCHEMA = _struct([
    ("persistent_id", _S), ("api_id", _L), ("category", _S), ("category_name", _S), ("crime_month", _S),
    ("crime_date", _D), ("postcode_district", _S), ("street_name", _S), ("street_id", _L), ("latitude", _F),
    ("longitude", _F), ("location_type", _S), ("outcome_category", _S), ("outcome_date", _S),
    ("scraped_at", _TS), ("source_endpoint", _S), ("source_month", _S)])
CRIMES_COLUMNS = [f.name for f in CRIMES_SCHEMA.fields]
# The sixteen columns of exports and relational copies (no source_month).
EXPORT_COLUMNS = CRIMES_COLUMNS[:-1]

SCRAPE_RUNS_DDL = (
    "run_id STRING, target_month STRING, postcode_district STRING, started_at TIMESTAMP, "
    "completed_at TIMESTAMP, status STRING, records_found INT, records_written INT, "
    "error_message STRING"
)
SCRAPE_RUNS_SCHEMA = _struct([
    ("run_id", _S), ("target_month", _S), ("postcode_district", _S), ("started_at", _TS), ("completed_at", _TS),
    ("status", _S), ("records_found", _I), ("records_written", _I), ("error_message", _S)])

REJECTS_SCHEMA = _struct([("source_month", _S), ("line_no", _I), ("reason", _S), ("line", _S),
                          ("archive", _S), ("member", _S)])

# Which street file each month was last loaded from, with a digest of its lines.
LOADED_FILES_SCHEMA = _struct([("source_month", _S), ("archive", _S), ("member", _S), ("lines", _L), ("digest", _S),
                               ("batch", _L)])
UNREADABLE_FILES_SCHEMA = _struct([("archive", _S), ("published_at", _TS), ("member", _S), ("error", _S)])

STREET_LINES_DDL = "archive STRING, published_at TIMESTAMP, member STRING, line_no INT, line STRING"

API_PAYLOADS_DDL = (
    "payload_id BIGINT, endpoint STRING, postcode_district STRING, query_month STRING, "
    "query_lat DOUBLE, query_lng DOUBLE, query_poly STRING, fetched_at TIMESTAMP, "
    "http_status INT, body STRING"
)

QUARANTINE_SCHEMA = _struct([("payload_id", _L), ("reason", _S), ("http_status", _I), ("body", _S),
                             ("fetched_at", _TS)])

GAZETTEER_DDL = "postcode STRING, latitude DOUBLE, longitude DOUBLE"
POSTCODE_REQUESTS_DDL = "request_id BIGINT, postcode STRING, radius_m INT, months INT, requested_at TIMESTAMP"
CUSTOM_AREAS_DDL = "area_id STRING, area_name STRING, poly STRING"
AVAILABILITY_DDL = "fetched_at TIMESTAMP, http_status INT, body STRING"

TABLE_DDL = {
    "crimes": CRIMES_DDL,
    "street_lines": STREET_LINES_DDL,
    "api_payloads": API_PAYLOADS_DDL,
    "availability": AVAILABILITY_DDL,
    "gazetteer": GAZETTEER_DDL,
    "postcode_requests": POSTCODE_REQUESTS_DDL,
    "custom_areas": CUSTOM_AREAS_DDL,
}

# The fourteen category slugs the district scorecard counts, in column order;
# each column is the slug with '-' turned into '_', except theft_from_person.
SCORECARD_CATEGORIES = [
    ("anti_social_behaviour", "anti-social-behaviour"),
    ("burglary", "burglary"),
    ("violent_crime", "violent-crime"),
    ("robbery", "robbery"),
    ("vehicle_crime", "vehicle-crime"),
    ("drugs", "drugs"),
    ("criminal_damage_arson", "criminal-damage-arson"),
    ("shoplifting", "shoplifting"),
    ("theft_from_person", "theft-from-the-person"),
    ("other_theft", "other-theft"),
    ("public_order", "public-order"),
    ("weapons", "weapons"),
    ("bicycle_theft", "bicycle-theft"),
    ("other_crime", "other-crime"),
]

# Feed constants: the member-name suffix of the region's monthly street files,
# the district label of bulk rows, the label of audit rows and file names, the
# lineage prefix of bulk rows and their location type.
STREET_FILE_SUFFIX = "-northern-ireland-street.csv"
BULK_DISTRICT = "NI"
AUDIT_DISTRICT = "ALL_BT"
BULK_ENDPOINT_PREFIX = "bulk-csv-archive/"
BULK_LOCATION_TYPE = "Force"
