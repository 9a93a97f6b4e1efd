"""Running aggregates over very long ordered partitions, computed in blocks.

A running count or a "last value seen" over a whole file is naturally a window
``partitionBy(file).orderBy(pos)``. That puts each file in one task, and a single
hub file can hold a large share of all rows. Here the order axis is cut into
blocks of ``block_size`` consecutive order values:

1. within each (partition key, block) a normal window computes the running value;
2. each block is summarised to one row (its total, its last non-null value, ...);
3. a window over the small block summary gives what every block inherits from
   the blocks before it;
4. the summary is joined back on (partition key, block).

All aggregates supported here are associative prefix operations, so the result
equals the single-window result exactly. The big side is shuffled once, on
(partition key, block); the summary has one row per block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16

#: Rows are dealt to one more partition for so many bytes of the files they come from.
PARTITION_BYTES = 2 << 20


@dataclass(frozen=True)
class Running:
    """One running aggregate.

    kind: ``count`` (running sum of a boolean or number, nulls as 0), ``last``
    (latest non-null value), ``first`` (earliest non-null value), ``max``
    (largest value so far; with a struct value this picks, for example, the
    first element of the current loop).
    exclusive: aggregate over the rows strictly before the current one.
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False


def count_of(name: str, cond: Column, exclusive: bool = False) -> Running:
    return Running(name, "count", F.when(cond, F.lit(1)).otherwise(F.lit(0)), exclusive)


def sum_of(name: str, value: Column, exclusive: bool = False) -> Running:
    return Running(name, "count", value, exclusive)


def last_of(name: str, value: Column, exclusive: bool = False) -> Running:
    return Running(name, "last", value, exclusive)


def first_of(name: str, value: Column) -> Running:
    return Running(name, "first", value)


def max_of(name: str, value: Column) -> Running:
    return Running(name, "max", value)


def rows_hash(df: DataFrame) -> Column:
    """An aggregate over every column of ``df`` (max of a per-row hash).

    Adding it to an aggregation over ``df`` that is joined back to ``df`` keeps
    both branches' projections identical, so Spark reuses one shuffle of the
    upstream rows instead of re-running them with fewer columns.
    """
    return F.max(F.xxhash64(*[F.col(c) for c in df.columns]))


def block_of(order: str | Column, block_size: int) -> Column:
    o = F.col(order) if isinstance(order, str) else order
    return F.floor(o / F.lit(block_size)).cast("long")


def input_bytes(df: DataFrame) -> int:
    """The size of the files that ``df`` is read from; 0 for rows that don't come from files."""
    sc = df.sparkSession.sparkContext
    total = 0
    for file in df.inputFiles():
        path = sc._jvm.org.apache.hadoop.fs.Path(sc._jvm.java.net.URI(file))
        total += path.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
    return total


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` into partitions whose size doesn't grow with the input.

    There are ``spark.sql.shuffle.partitions`` of them, or more where the files behind ``df`` are large, and they are never
    put together again: a task that sorts its rows then needs the same memory whatever has landed.
    """
    n = -(-input_bytes(df) // PARTITION_BYTES)
    return df.repartition(max(n, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def running_aggregates(
    df: DataFrame,
    by: list[str],
    order: str,
    aggs: list[Running],
    block: str | None = None,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Add one column per ``Running`` aggregate, ordered by ``order`` within ``by``.

    ``order`` must be unique within ``by``; rows with a null ``by`` value are
    dropped. ``block`` names an existing block
    column (rows of one block must be consecutive in ``order``); when omitted,
    blocks are ``order // block_size``, so a block never holds more than
    ``block_size`` rows when ``order`` is an integer position. If ``df`` is
    already hash-partitioned on ``by + [block]`` no further shuffle of the big
    side happens.
    """
    blk = block or "_blk"
    d = df if block else df.withColumn(blk, block_of(order, block_size))
    keys = [*by, blk]
    # Rows with a null key or block cannot join their summary; stating that up
    # front keeps both branches' plans identical below the shared shuffle.
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    d = d.filter(not_null)
    vals = {a.name: f"_v_{a.name}" for a in aggs}
    d = d.select("*", *[a.expr.alias(vals[a.name]) for a in aggs])

    incl = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    inner_cols = []
    summary_cols = []
    for a in aggs:
        v = F.col(vals[a.name])
        w = excl if a.exclusive else incl
        has = F.when(v.isNotNull(), F.col(order))
        if a.kind == "count":
            inner_cols.append(F.coalesce(F.sum(v).over(w), F.lit(0)).alias(f"_in_{a.name}"))
            summary_cols.append(F.coalesce(F.sum(v), F.lit(0)).alias(f"_bk_{a.name}"))
        elif a.kind == "last":
            inner_cols.append(F.last(v, ignorenulls=True).over(w).alias(f"_in_{a.name}"))
            summary_cols.append(F.max_by(v, has).alias(f"_bk_{a.name}"))
        elif a.kind == "first":
            inner_cols.append(F.first(v, ignorenulls=True).over(w).alias(f"_in_{a.name}"))
            summary_cols.append(F.min_by(v, has).alias(f"_bk_{a.name}"))
        elif a.kind == "max":
            inner_cols.append(F.max(v).over(w).alias(f"_in_{a.name}"))
            summary_cols.append(F.max(v).alias(f"_bk_{a.name}"))
        else:
            raise ValueError(f"unknown running aggregate kind {a.kind!r}")

    inner = d.select("*", *inner_cols)

    # The summary reads every input column (one hash per row) so that both
    # branches share one shuffle: with fewer columns, column pruning would give
    # the summary branch its own exchange and recompute everything upstream.
    summary_cols.append(rows_hash(d).alias("_rows_hash"))
    alive = F.col("_rows_hash").isNotNull()
    before = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = []
    for a in aggs:
        b = F.col(f"_bk_{a.name}")
        if a.kind == "count":
            pre = F.when(alive, F.coalesce(F.sum(b).over(before), F.lit(0))).otherwise(F.lit(0))
        elif a.kind == "last":
            pre = F.when(alive, F.last(b, ignorenulls=True).over(before))
        elif a.kind == "max":
            pre = F.when(alive, F.max(b).over(before))
        else:
            pre = F.when(alive, F.first(b, ignorenulls=True).over(before))
        prefix_cols.append(pre.alias(f"_pre_{a.name}"))
    summary = d.groupBy(*keys).agg(*summary_cols).select(*keys, *prefix_cols)

    out = inner.join(summary, keys, "inner")
    finals = []
    for a in aggs:
        i, p = F.col(f"_in_{a.name}"), F.col(f"_pre_{a.name}")
        if a.kind == "count":
            finals.append((p + i).alias(a.name))
        elif a.kind == "last":
            finals.append(F.coalesce(i, p).alias(a.name))
        elif a.kind == "max":
            finals.append(F.greatest(i, p).alias(a.name))
        else:
            finals.append(F.coalesce(p, i).alias(a.name))
    return out.select(*df.columns, *finals)
