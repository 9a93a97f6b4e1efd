"""Near-duplicate vectors by collision counting over one-dimensional projections.

Vectors are projected on many random directions and sorted along each. Around each vector, a
window on every direction holds the vectors it collides with; a pair that collides often enough is
verified by its exact cosine. Close vectors fall into the same window more often than others, and
the count asked for follows from the share of links that may be missed.
"""

from __future__ import annotations

from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.components import connected_components

DIRECTIONS = 32
#: Half the width of a window, in standard deviations of how far apart a pair of the least similarity is projected.
WIDTH = 2.0
#: Share of links of the least similarity that may have too few collisions.
MISSED = 1e-5
#: Vectors of one block; blocks of a label are compared pair by pair.
BLOCK = 4096


def least_collisions() -> int:
    """The greatest count that all but the given share of pairs at the least similarity reach."""
    p = erf(WIDTH / sqrt(2))
    below = np.cumsum([comb(DIRECTIONS, k) * p**k * (1 - p) ** (DIRECTIONS - k) for k in range(DIRECTIONS + 1)])
    return int(np.searchsorted(below, MISSED))


def linked(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two blocks of vectors whose cosine is at least the given one."""
    norms = [np.sqrt((x * x).sum(axis=1)) for x in (left, right)]
    directions = np.random.default_rng(7).standard_normal((left.shape[1], DIRECTIONS))
    near, far = left / norms[0][:, None] @ directions, right / norms[1][:, None] @ directions
    width = WIDTH * sqrt(2 * max(0.0, 1 - cosine)) + 1e-9
    order = np.argsort(far, axis=0)
    ranked = np.take_along_axis(far, order, axis=0)
    first = np.stack([np.searchsorted(ranked[:, k], near[:, k] - width, "left") for k in range(DIRECTIONS)], axis=1).tolist()
    last = np.stack([np.searchsorted(ranked[:, k], near[:, k] + width, "right") for k in range(DIRECTIONS)], axis=1).tolist()
    order, least = np.ascontiguousarray(order.T), least_collisions()
    a, b = [], []
    for row in range(len(left)):
        collisions = np.zeros(len(right), np.uint8)
        for k in range(DIRECTIONS):
            collisions[order[k, first[row][k] : last[row][k]]] += 1
        some = np.flatnonzero(collisions >= least)
        some = some[right[some] @ left[row] / (norms[1][some] * norms[0][row]) >= cosine]
        a.append(np.full(len(some), row))
        b.append(some)
    return np.concatenate(a), np.concatenate(b)


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node that links reach."""
    least = np.arange(n)
    while True:
        low = least.copy()
        np.minimum.at(low, a, least[b])
        np.minimum.at(low, b, least[a])
        low = low[low]
        if (low == least).all():
            return least
        least = low


def compare_blocks(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """How many vectors each vector of two blocks is linked with, and the smallest id it reaches there: (id, links, least)."""
    rows = rows.sort_values("id", ignore_index=True)
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
    side = [np.flatnonzero(rows["block"] == k) for k in sorted(set(rows["block"]))]
    left, right = side[0], side[-1]
    same = len(side) == 1
    if not same or rows["low"][0] == rows["high"][0]:
        a, b = linked(vectors[left], vectors[right], cosine)
        a, b = left[a], right[b]
        a, b = (a[a < b], b[a < b]) if same else (a, b)
    else:
        a = b = np.zeros(0, np.int64)
    copies = rows["copies"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    ids = rows["id"].to_numpy()
    found = pd.DataFrame({"id": ids, "links": links.astype(np.int64), "least": ids[smallest_reached(len(rows), a, b)]})
    return found[found["links"] > 0]


def near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between the vectors of each label: (vec_id, n_links, component_id, kept).

    Two vectors are linked if their labels are equal and their cosine in double precision is at
    least ``cosine``. Vectors that are null, zero or of another length, or that hold a null or a
    number that isn't finite, are linked with nothing, as are those without a label. Equal vectors
    are compared once and counted as often as they occur.
    """
    finite = "embedding IS NOT NULL AND label IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf')) AND exists(embedding, x -> x <> 0)"
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding")).withColumn("valid", F.coalesce(F.expr(finite), F.lit(False)))
    key = ["label", "mark1", "mark2", "size"]
    rows = rows.select("vec_id", "label", "embedding", "valid", F.size("embedding").alias("size"), F.xxhash64("embedding").alias("mark1"), F.hash("embedding").alias("mark2"))
    classes = rows.filter("valid").groupBy(*key).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    singles = rows.filter("valid").join(classes.select("id", "copies"), F.col("vec_id") == F.col("id")).dropDuplicates(["id"]).select("id", "copies", "label", "size", "embedding")

    blocks = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = singles.join(F.broadcast(blocks) if blocks.count() < 100_000 else blocks, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = dealt.select("id", "copies", "label", "size", "embedding", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = dealt.groupBy("label", "size", "low", "high").applyInPandas(lambda rows: compare_blocks(rows, cosine), "id long, links long, least long").checkpoint()

    groups = connected_components(found.select(F.col("least").alias("a"), F.col("id").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = classes.join(links, "id", "left").join(groups, "id", "left")
    classes = classes.select(*key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")).withColumn("valid", F.lit(True))
    result = rows.select("vec_id", *key, "valid").join(classes, [*key, "valid"], "left")
    result = result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all vectors."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
