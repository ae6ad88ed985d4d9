"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Optional sign, digits with a point anywhere or none, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_finite(c: Column | str) -> Column:
    """Non-NULL and neither NaN nor infinite."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(is_finite(c), c)


def round1(c: Column | str) -> Column:
    """Round to one decimal, half to even, on the double's shortest decimal form."""
    return F.bround(col_of(c).cast("double"), 1)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as double; NULL when den is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def trend_label(pct: Column | str) -> Column:
    """'INCREASING' above 10, 'DECREASING' below -10, else 'STABLE' (also NULL)."""
    p = col_of(pct)
    return (F.when(p > 10, F.lit("INCREASING"))
            .when(p < -10, F.lit("DECREASING"))
            .otherwise(F.lit("STABLE")))


def yoy_pct(current: Column | str, prior: Column | str) -> Column:
    """(current - prior) / prior * 100 rounded to one decimal; NULL when prior is 0."""
    cur, pri = col_of(current).cast("double"), col_of(prior).cast("double")
    return round1(F.when(pri != 0, (cur - pri) / pri * 100.0))
