"""The four report views as SQL text, which the catalog keeps.

They read the incident table's files by path each time they are queried, so they show rows
that were loaded after the views were made.
"""

from __future__ import annotations

from ..schemas import SCORECARD_CATEGORIES

CRIME_BY_POSTCODE_MONTH = """SELECT postcode_district, crime_month, crime_date, category, category_name, count(*) AS crime_count
FROM {crimes} GROUP BY ALL
ORDER BY postcode_district, crime_date DESC, crime_count DESC, category, category_name, crime_month"""

CRIME_SCORE_12M = """SELECT postcode_district, count(*) AS total_crimes_12m,
""" + "\n".join(f"  count_if(category = '{slug}') AS {name}," for name, slug in SCORECARD_CATEGORIES) + """
  bround(count(*) / 12D, 1) AS avg_crimes_per_month
FROM {crimes} WHERE crime_date >= add_months(DATE '{as_of}', -12)
GROUP BY postcode_district ORDER BY total_crimes_12m DESC, postcode_district"""

CRIME_YOY_TREND = """WITH counted AS (
  SELECT postcode_district, count_if(crime_date >= add_months(DATE '{as_of}', -12)) AS crimes_current,
    count_if(crime_date < add_months(DATE '{as_of}', -12)) AS crimes_prior
  FROM {crimes} WHERE crime_date >= add_months(DATE '{as_of}', -24) GROUP BY postcode_district
),
compared AS (
  SELECT *, bround(try_divide(CAST(crimes_current - crimes_prior AS DOUBLE), crimes_prior) * 100, 1) AS yoy_change_pct
  FROM counted WHERE crimes_current > 0
)
SELECT *, CASE WHEN yoy_change_pct > 10 THEN 'INCREASING' WHEN yoy_change_pct < -10 THEN 'DECREASING' ELSE 'STABLE' END AS trend
FROM compared ORDER BY yoy_change_pct DESC NULLS LAST, postcode_district"""

STREET_HOTSPOTS = """SELECT postcode_district, street_name, latitude, longitude, count(*) AS total_crimes, max(crime_date) AS last_seen
FROM {crimes} WHERE crime_date >= add_months(DATE '{as_of}', -12) AND street_name IS NOT NULL AND latitude IS NOT NULL
GROUP BY ALL ORDER BY total_crimes DESC, postcode_district, street_name, latitude, longitude"""

REPORT_VIEWS = {
    "v_crime_by_postcode_month": CRIME_BY_POSTCODE_MONTH,
    "v_crime_score_12m": CRIME_SCORE_12M,
    "v_crime_yoy_trend": CRIME_YOY_TREND,
    "v_street_hotspots": STREET_HOTSPOTS,
}
