"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.selection import free_name

#: Up to so many sources the rates are sent to every task; beyond, they are joined by source.
SENT_SOURCES = 50_000


def source_rates(documents: DataFrame, weights: DataFrame | None = None, flatten: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """How often each source is to be repeated on average: (source, rate).

    ``weights`` (source, weight) gives the share of characters that each source should have in the
    mix; sources that it leaves out get none. Without it, shares follow the sources' sizes to the
    power ``flatten``, which lifts small sources. The mix has ``epochs`` times the characters of
    all documents. Documents without a source are a source of their own, null.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        shares = weights.select(F.col("source").alias("of"), F.col("weight").cast("double"))
        weighted = sizes.join(shares, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    total = weighted.agg(F.sum("size").alias("all_size"), F.sum(F.when(F.col("size") > 0, F.col("weight"))).alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") * F.lit(epochs) / F.col("size")
    return weighted.join(F.broadcast(total)).select("source", F.coalesce(F.when(F.col("size") > 0, rate), F.lit(0.0)).alias("rate"))


def _distribution(rates: pa.Array) -> pa.Array:
    """The Poisson distribution function at ``least``, ``least`` + 1, ..., where all but 1e-12 lies between."""
    found = []
    for rate in rates.to_pylist():
        spread = 9 * math.sqrt(rate) + 30
        least = max(0, int(rate - spread))
        steps = np.arange(least + 1, int(rate + spread) + 1)
        logs = least * math.log(rate) - rate - math.lgamma(least + 1) if rate > 0 else 0.0
        logs = np.cumsum(np.concatenate(([logs], np.log(rate / steps) if rate > 0 else np.full(len(steps), -np.inf))))
        found.append({"least": least, "below": np.cumsum(np.exp(logs))})
    return pa.array(found, pa.struct([("least", pa.int64()), ("below", pa.list_(pa.float64()))]))


def _copies(documents: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """The rows of the mix in random order: (row, copy, place), where ``row`` has all columns of a document."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("from"), uniform.alias("u"))
    distribution = F.arrow_udf(_distribution, "struct<least: long, below: array<double>>")
    table = rates.select(F.col("source").alias("of"), distribution("rate").alias("poisson")).checkpoint()
    if table.count() <= SENT_SOURCES:
        table = F.broadcast(table)
    drawn = rows.join(table, F.col("from").eqNullSafe(F.col("of")))
    n = F.expr("int(poisson.least + size(filter(poisson.below, p -> p < u)))")
    copies = drawn.withColumn("n", n).filter("n > 0").select("row", "id", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    copies = copies.select("row", "copy", F.xxhash64(F.lit(seed + 1), "id", "copy").alias("place"))
    return copies.repartition("place").sortWithinPartitions("place")


def mix(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeats each document as often as a Poisson variable with its source's rate says, in random order.

    Adds ``copy`` (1, 2, ...) and ``place``, a random number by which the rows of every output
    partition are sorted; partitions get rows at random. If documents have columns of these names, the
    new ones end in an underscore. The variable is inverted from a hash of
    doc_id and seed, so a run can be repeated, and rows of one doc_id are repeated alike. Null and
    empty texts are treated like others of their source; a source without any character has rate 0.
    """
    added = (F.col(name).alias(free_name(documents, name)) for name in ("copy", "place"))
    return _copies(documents, rates, seed).select("row.*", *added)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed so that small sources weigh more than by their size."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return mix(documents, source_rates(documents))


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The same mix of the given documents, with their own columns."""
    return _copies(documents, source_rates(documents), 0).select("row.*")
