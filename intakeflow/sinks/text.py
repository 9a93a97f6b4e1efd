"""Text sinks: delimited lines and records split over folders.

Records are written verbatim with the text writer; the CSV writer would trim,
quote and escape values. Every writer makes a new folder and fails if it exists:
nothing that was there before is ever removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

CTRL_A = "\u0001"


def delimited_lines(df: DataFrame, sep: str = CTRL_A, columns: list[str] | None = None) -> DataFrame:
    """One ``line`` per row: the values in column order joined with ``sep``.

    A null becomes the empty string; there is no header, quoting or escaping and
    no trailing separator.
    """
    cols = columns or df.columns
    return df.select(F.array_join(F.array(*[F.col(c).cast("string") for c in cols]), sep, "").alias("line"))


def write_lines(
    df: DataFrame, path: str, column: str = "line", num_files: int | None = None, line_sep: str = "\n"
) -> None:
    """Write one text line per row into the new folder ``path``.

    ``line_sep`` ends every record; a separator that cannot occur in the values
    keeps one record per row even when values hold line breaks.
    """
    out = df.select(F.col(column).alias("value"))
    if num_files:
        out = out.repartition(num_files)
    out.write.option("lineSep", line_sep).text(path)


def write_delimited(df: DataFrame, path: str, sep: str = CTRL_A, num_files: int | None = None) -> None:
    """Write rows as ``sep``-separated text lines, null as empty (no header)."""
    write_lines(delimited_lines(df, sep), path, num_files=num_files)


def write_split(
    rows: DataFrame,
    path: str,
    by: list[str],
    order: list[str],
    record: str = "record",
    num_files: int | None = None,
    counts: dict[str, str] | None = None,
) -> dict[str, int]:
    """Write records to one folder for each value of ``by``, in one pass and in order.

    Folders are ``<path>/<by>=<value>/...``. Rows are dealt to tasks by ranges of ``by`` and ``order``, so that many
    tasks write a large folder and its part files, read in the order of their names, are sorted. ``num_files``
    is the number of tasks, by default ``spark.sql.shuffle.partitions``; a folder has no more files than that. ``counts`` names
    conditions (SQL over the columns): the result says how many of the written rows meet each, counted by the write itself.

    Small folders cost time for each file rather than for its bytes, so rows are spread over all tasks however few bytes they have.

    ``rows`` are read twice, to find the ranges and to write: pass a stored table.
    """
    keys = [*by, *order]
    num_files = num_files or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys)
    seen = Observation()
    if counts:
        dealt = dealt.observe(seen, *[F.count_if(F.expr(c)).alias(name) for name, c in counts.items()])
    dealt.select(*by, F.col(record).alias("value")).write.partitionBy(*by).text(path)
    return dict(seen.get) if counts else {}
