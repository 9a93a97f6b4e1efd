"""Generic row operators used by the segment and feed jobs.

* ``strip_chars``: delete characters from a text column;
* ``filter_segments``: keep rows whose text starts with one of some literal prefixes;
* ``widen_segment``: spread an element array into numbered columns;
* ``route_rows``: label every row with exactly one route;
* ``union_ragged``: bag union of frames whose columns differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.columns import element


def strip_chars(df: DataFrame, column: str, chars: str) -> DataFrame:
    """Delete every occurrence of each character of ``chars`` (characters, not a pattern)."""
    return df.withColumn(column, F.translate(column, chars, ""))


def any_prefix(column: str, prefixes: list[str]) -> Column:
    """True when the column starts with one of the literal, case-sensitive prefixes."""
    return reduce(lambda a, b: a | b, [F.col(column).startswith(p) for p in prefixes], F.lit(False))


def filter_segments(df: DataFrame, prefixes: list[str], column: str = "segment") -> DataFrame:
    return df.filter(any_prefix(column, prefixes))


def widen_segment(df: DataFrame, prefix: str, width: int, el: str = "el") -> DataFrame:
    """Add ``<prefix>01`` .. ``<prefix><width>``: elements 1..width, null when empty or absent."""
    return df.select("*", *[element(el, i).alias(f"{prefix}{i:02d}") for i in range(1, width + 1)])


def route_rows(df: DataFrame, cases: list[tuple[str, Column]], otherwise: str, name: str = "route") -> DataFrame:
    """Label each row with the first route whose test is true, else ``otherwise``.

    A null test counts as false, so every row takes exactly one route.
    """
    expr = F.lit(otherwise)
    for label, test in reversed(cases):
        expr = F.when(F.coalesce(test, F.lit(False)), F.lit(label)).otherwise(expr)
    return df.withColumn(name, expr)


def union_ragged(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a frame are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
