"""Month and date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

STRICT_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"
EPOCH = dt.date(1970, 1, 1)


def is_strict_month(c: Column | str) -> Column:
    """True when the text is exactly YYYY-MM with month 01-12 (NULL -> False)."""
    return F.coalesce(col_of(c).rlike(STRICT_MONTH), F.lit(False))


def month_start(c: Column | str) -> Column:
    """First day of a strict YYYY-MM month, else NULL. A plain cast would
    accept '2024-1' or '2024-01-15'."""
    c = col_of(c)
    return F.when(is_strict_month(c), F.to_date(F.concat(c, F.lit("-01"))))


def month_start_or_epoch(c: Column | str) -> Column:
    """As month_start, with 1970-01-01 standing in for an unparseable month."""
    return F.coalesce(month_start(c), F.lit(EPOCH))


def month_number(c: Column | str) -> Column:
    """year * 12 + month of a strict YYYY-MM text, else NULL; differences of
    these are whole-month lags."""
    c = col_of(c)
    return F.when(is_strict_month(c),
                  F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int"))


def months_before(as_of, n: int | Column) -> Column:
    """as_of minus n months, keeping the day and clamping to the month's end."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.add_months(as_of_col(as_of), -n_col)


def as_of_col(as_of) -> Column:
    """A date literal (or column) for an as-of parameter given as date, text or column."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    return F.lit(as_of)


def in_trailing_window(date_col: Column | str, as_of, months: int | Column = 12, offset: int | Column = 0) -> Column:
    """crime_date inside the trailing window of ``months`` months before as_of.

    With offset 0 there is no upper bound (future rows count). With offset k > 0
    the window is as_of - (n + k) months <= date < as_of - k months.
    """
    d = col_of(date_col)
    if isinstance(offset, int) and offset == 0:
        return d >= months_before(as_of, months)
    off = offset if isinstance(offset, Column) else F.lit(int(offset))
    n = months if isinstance(months, Column) else F.lit(int(months))
    return (d >= F.add_months(as_of_col(as_of), -(n + off))) & (d < F.add_months(as_of_col(as_of), -off))
