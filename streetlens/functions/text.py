"""Text expressions: slugs, display names, blanks, trimming, postcodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROLS = "".join(map(chr, range(0x21)))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slug(c: Column | str) -> Column:
    """Lower-case, each run outside a-z0-9 becomes '-', edge '-' removed.

    '' stays ''; NULL stays NULL.
    """
    dashed = F.regexp_replace(F.lower(col_of(c)), r"[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, r"^-+|-+$", "")


def humanise(c: Column | str) -> Column:
    """'anti-social-behaviour' -> 'Anti Social Behaviour'.

    Splits on '-', drops empty words, upper-cases each word's first letter and
    keeps the rest as given, joined by single spaces.
    """
    words = F.filter(F.split(col_of(c), "-", -1), lambda w: w != "")
    caps = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.array_join(caps, " ")


def blank_to_null(c: Column | str) -> Column:
    """'' becomes NULL; every other value is kept unchanged."""
    c = col_of(c)
    return F.when(c != "", c)


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = col_of(c)
    return c.isNull() | c.rlike(r"^\s*$")


def trim_controls(c: Column | str) -> Column:
    """Trim characters U+0000 to U+0020 from both ends (Spark's trim keeps tabs)."""
    return F.btrim(col_of(c), F.lit(CONTROLS))


def postcode_key(c: Column | str) -> Column:
    """Matching key of a postcode: all white space removed (tabs and U+00A0
    included), upper-cased."""
    return F.upper(F.regexp_replace(col_of(c), r"(?U)[\s\u00A0\uFEFF]+", ""))


def postcode_display(c: Column | str) -> Column:
    """The typed code trimmed of characters up to U+0020 and upper-cased; inner
    spacing is kept."""
    return F.upper(trim_controls(c))
