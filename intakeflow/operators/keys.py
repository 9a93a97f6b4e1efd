"""Composite record keys.

Delimited records are split on a literal delimiter (every empty field kept, also
trailing ones) and the key is the list of fields at the given 0-based positions,
untrimmed and case-sensitive. A record with too few fields for the largest
position cannot form a key and is quarantined instead of failing the run.

Keys are compared as arrays, so ('a_b', 'c') and ('a', 'b_c') stay different;
``join_key`` gives the underscore-joined key string that legacy outputs are keyed by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.columns import col_or, feed_of, split_literal


@dataclass(frozen=True)
class DelimitedLayout:
    """How one delimited feed is keyed."""

    delimiter: str
    positions: tuple[int, ...]
    regex: bool = False

    @property
    def width(self) -> int:
        """Fields a record needs to form a key."""
        return max(self.positions) + 1


# Delimiter and 0-based key positions of each delimited feed of the landing zone.
LANDING_FEEDS: dict[str, DelimitedLayout] = {
    "elig": DelimitedLayout("|", (0, 1)),
    "pay": DelimitedLayout(",", (1,)),
    "prov": DelimitedLayout("\t", (0, 3)),
    "rxc": DelimitedLayout(";", (0, 3, 4)),
}


def fields_of(record: str | Column, layout: DelimitedLayout) -> Column:
    if layout.regex:
        return F.split(col_or(record), F.lit(layout.delimiter), -1)
    return split_literal(record, layout.delimiter)


def key_expr(record: str | Column, layout: DelimitedLayout) -> tuple[Column, Column]:
    """(n_fields, key) for one layout; key is null when the record is too short."""
    fields = fields_of(record, layout)
    n = F.size(fields)
    key = F.when(n >= layout.width, F.array(*[F.get(fields, p) for p in layout.positions]))
    return n, key


def key_by_positions(
    df: DataFrame, delimiter: str, positions: list[int], record: str = "record", regex: bool = False
) -> DataFrame:
    """Add ``n_fields`` and ``key`` (null for a record too short to hold the key)."""
    n, key = key_expr(record, DelimitedLayout(delimiter, tuple(positions), regex))
    return df.withColumn("n_fields", n.cast("int")).withColumn("key", key)


def key_by_feed(
    df: DataFrame, layouts: dict[str, DelimitedLayout] = LANDING_FEEDS, record: str = "record", path: str = "file_name"
) -> DataFrame:
    """Key every record by its feed's layout; the feed is the path component after /landing/.

    Adds ``feed``, ``n_fields`` and ``key``. Records of feeds without a layout stay,
    with nulls, so that they show up among the records that have no key.
    """
    d = df.withColumn("feed", feed_of(path))
    n_expr, key_col = None, None
    for feed, layout in layouts.items():
        n, key = key_expr(record, layout)
        cond = F.col("feed") == feed
        n_expr = F.when(cond, n) if n_expr is None else n_expr.when(cond, n)
        key_col = F.when(cond, key) if key_col is None else key_col.when(cond, key)
    return d.withColumn("n_fields", n_expr.cast("int")).withColumn("key", key_col)


def layout_expr(delimiter: Column, positions: Column, record: str | Column = "record") -> tuple[Column, Column]:
    """(n_fields, key) when delimiter and positions come from the data (one run per row).

    ``positions`` is an array<int> column of 0-based positions.
    """
    fields = split_literal(record, delimiter)
    n = F.size(fields)
    width = F.array_max(positions) + 1
    key = F.when(n >= width, F.transform(positions, lambda p: F.get(fields, p)))
    return n, key


def join_key(key: str | Column, sep: str = "_") -> Column:
    """The key parts joined into one string with ``sep`` (the legacy key format)."""
    return F.array_join(col_or(key), sep)


def parse_positions(text: str | Column) -> Column:
    """'0,3,4' -> array(0, 3, 4); null unless it is a comma list of non-negative integers."""
    t = col_or(text)
    ok = t.rlike(r"^\s*[0-9]+\s*(,\s*[0-9]+\s*)*$")
    positions = F.transform(F.split(t, ","), lambda x: F.trim(x).try_cast("int"))
    return F.when(ok & ~F.exists(positions, lambda p: p.isNull()), positions)

