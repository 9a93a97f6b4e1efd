"""Duplicate marking on composite keys.

A key group can be huge: a placeholder member id may be shared by a third of
all records. Nothing here sends a whole key group to one task:

* ``mark_first`` finds each key's first record with a partially aggregated
  ``min`` (map-side combine collapses a hot key before the shuffle), stores it and
  joins it back; only against a stored table can AQE split a skewed join partition.
* ``rank_within_key`` numbers records inside a key with the blocked running
  scan, so a hot key is cut into blocks of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.graph import cut_lineage
from intakeflow.operators.scan import DEFAULT_BLOCK_SIZE, count_of, running_aggregates


def mark_first(df: DataFrame, keys: list[str], order: list[str], flag: str = "is_duplicate") -> DataFrame:
    """Add ``flag``: false for the first record of each key by ``order``, true for all others.

    ``order`` must identify a record within its key. Payloads are never compared.
    """
    pos = F.struct(*[F.col(c) for c in order])
    firsts = cut_lineage(df.groupBy(*keys).agg(F.min(pos).alias("_first")))
    return df.join(firsts, keys, "inner").withColumn(flag, pos != F.col("_first")).drop("_first")


def rank_within_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    block: Column,
    name: str = "dup_rank",
) -> DataFrame:
    """Add the 1-based position of each record within its key, ordered by ``order``.

    ``block`` groups consecutive records of the order (for example
    ``struct(file_mtime, file_name, line_no div N)``) so that a hot key is
    numbered in bounded pieces.
    """
    d = df.withColumn("_order", F.struct(*[F.col(c) for c in order])).withColumn("_rblk", block)
    out = running_aggregates(d, keys, "_order", [count_of(name, F.lit(True))], block="_rblk")
    return out.drop("_order", "_rblk")


def file_order_block(file_cols: list[str], line_col: str = "line_no", block_size: int = DEFAULT_BLOCK_SIZE) -> Column:
    """Block of a record ordered by (file columns..., line): same file, same line range."""
    return F.struct(*[F.col(c) for c in file_cols], F.floor(F.col(line_col) / block_size).alias("_lb"))


def gate_counts(keyed: DataFrame, by: list[str]) -> DataFrame:
    """Per group: n_records (with a key), n_unique (distinct keys), n_duplicates and n_quarantined (without a key)."""
    has_key = F.col("key").isNotNull()
    records = F.coalesce(F.sum(F.when(has_key, F.col("_n"))), F.lit(0))
    unique = F.count_if(has_key)
    return keyed.groupBy(*by, "key").agg(F.count("*").alias("_n")).groupBy(*by).agg(
        records.alias("n_records"),
        unique.alias("n_unique"),
        (records - unique).alias("n_duplicates"),
        F.coalesce(F.sum(F.when(~has_key, F.col("_n"))), F.lit(0)).alias("n_quarantined"),
    )


def gate_status(n_duplicates: Column, armed: Column) -> Column:
    """201 when the gate is armed and duplicates exist, else 0."""
    return F.when(armed & (n_duplicates > 0), F.lit(201)).otherwise(F.lit(0)).cast("int")
