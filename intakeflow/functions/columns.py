"""Column expressions shared by the feed and claim jobs.

Everything here returns a Spark ``Column`` built from built-in functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the feeds write it: optional sign, digits, optional
# fraction ("150", "150.5", "-0.25", ".5"). Anything else is not a number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullif_empty(c: str | Column) -> Column:
    """Empty string becomes null; everything else passes verbatim."""
    c = col_or(c)
    return F.when(c != "", c)


def element(el: str | Column, i: int) -> Column:
    """0-based element ``i`` of an element array; null when absent or empty."""
    return nullif_empty(F.get(col_or(el), i))


def split_literal(c: str | Column, sep: str | Column, limit: int = -1) -> Column:
    """Split on a literal separator, keeping every empty piece (trailing too)."""
    if isinstance(sep, str):
        return F.split(col_or(c), F.lit(re.escape(sep)), limit)
    # A per-row separator: quote it as a regex literal with \Q...\E.
    return F.split(col_or(c), F.concat(F.lit("\\Q"), sep, F.lit("\\E")), limit)


def split_elements(segment: str | Column, sep: str = "*") -> Column:
    """Split an X12 segment into elements after removing trailing separators.

    Interior empty elements are kept as ''. Composites (':') are not split.
    """
    trimmed = F.regexp_replace(col_or(segment), re.escape(sep) + "+$", "")
    return split_literal(trimmed, sep)


def all_elements(segment: str | Column, sep: str = "*") -> Column:
    """Split an X12 segment into elements, empty ones at its end included."""
    return split_literal(segment, sep)


def segment_tag(segment: str | Column, sep: str = "*") -> Column:
    """Text before the first element separator, or the whole segment."""
    return F.substring_index(col_or(segment), sep, 1)


def strip_one_cr(c: str | Column) -> Column:
    """Remove a single trailing carriage return."""
    return F.regexp_replace(col_or(c), "\r\\z", "")


def to_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal text to a decimal; null when empty or not a decimal number."""
    c = col_or(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def to_date_yyyymmdd(c: str | Column) -> Column:
    """yyyyMMdd text to a date; null when empty or not a valid calendar date."""
    c = col_or(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def path_component(path: str | Column, after: str) -> Column:
    """The path component that follows ``/after/`` (e.g. the feed of /landing/<feed>/...)."""
    return F.regexp_extract(col_or(path), "/" + re.escape(after) + "/([^/]+)", 1)


def feed_of(path: str | Column) -> Column:
    """Feed name of a landed file: the path component after /landing/."""
    return path_component(path, "landing")


def last_path_component(path: str | Column) -> Column:
    return F.regexp_extract(col_or(path), "([^/]*)/*$", 1)


def count_char(c: str | Column, ch: str) -> Column:
    c = col_or(c)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))
