"""DuckDB SQL fragments shared by the reference SQL of the reports.

The reference SQL states what a report returns over the landed tables
(registered as views under their table names); tests compare each report with
it. ``AS_OF_SQL`` derives the default as-of date exactly as
``plans.common.default_as_of`` does.
"""

AS_OF_SQL = """params AS (
  SELECT CAST(strptime(max(source_month), '%Y-%m') + INTERVAL 1 MONTH AS DATE) AS as_of
  FROM crimes WHERE regexp_full_match(source_month, '[0-9]{4}-(0[1-9]|1[0-2])')
)"""

# White space removed from postcodes before matching (Unicode white space).
WS_CLASS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"

PROBES_SQL = f"""req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM postcode_requests) WHERE rn = 1
),
gkey AS (
  SELECT upper(regexp_replace(postcode, '{WS_CLASS}', '', 'g')) AS k, min(postcode) AS matched
  FROM gazetteer GROUP BY 1
),
gaz AS (
  SELECT gkey.k, gkey.matched, g.latitude, g.longitude FROM gkey JOIN gazetteer g ON g.postcode = gkey.matched
),
geo AS (
  SELECT req.*, upper(regexp_replace(req.postcode, '{WS_CLASS}', '', 'g')) AS normalised,
         gaz.matched AS g_matched, gaz.latitude AS g_lat, gaz.longitude AS g_lng,
         (gaz.matched IS NOT NULL AND gaz.latitude IS NOT NULL AND gaz.longitude IS NOT NULL) AS found
  FROM req LEFT JOIN gaz ON upper(regexp_replace(req.postcode, '{WS_CLASS}', '', 'g')) = gaz.k
),
probes AS (
  SELECT DISTINCT g_matched AS postcode, g_lat AS plat, g_lng AS plng FROM geo
  WHERE found AND isfinite(g_lat) AND isfinite(g_lng)
)"""

FINITE_CRIMES_SQL = """fc AS (
  SELECT * FROM crimes WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND isfinite(latitude) AND isfinite(longitude)
)"""


def haversine_sql(plat: str, plng: str, lat: str, lng: str) -> str:
    """The haversine distance in metres, term for term as the Spark expression."""
    return (f"(2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians({lat}) - radians({plat})) / 2), 2) + "
            f"cos(radians({plat})) * cos(radians({lat})) * pow(sin((radians({lng}) - radians({plng})) / 2), 2)))))")


def round1_sql(x: str) -> str:
    """Half-to-even rounding to one decimal of a double's shortest decimal form."""
    return f"CAST(round_even(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 1) AS DOUBLE)"
