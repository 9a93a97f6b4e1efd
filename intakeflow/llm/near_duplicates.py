"""Near-duplicate documents, found by a Hamming join over b-bit MinHash signatures.

A signature has 60 places of 16 bits; the share of places in which two signatures agree estimates
the similarity of the two shingle sets. Signatures are cut into 10 chunks of 6 places. Two
signatures that differ in fewer than 20 places have, by the pigeonhole principle, a chunk in which
they differ in one place at most. So each chunk is indexed under the 6 keys that leave one of its
places out, and any such pair shares a key. Pairs at the least similarity of 0.8 differ in 12
places on average; those beyond the guaranteed distance still share a key but for about one in
40,000. Links are confirmed on the full shingle sets.

Each document also has an odd sketch: 1,024 bits, each of which tells whether an odd number of
shingles falls on it. Two sketches differ in no more bits than the sets differ in shingles, so
most pairs below the least similarity are ruled out without a look at their texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.components import connected_components
from intakeflow.llm.selection import select_ids
from intakeflow.llm.text import MULTIPLIER, mix, shingles, values

CHUNKS, PLACES, BITS = 10, 6, 16
SKETCH_WORDS = 16
SEEDS = mix(np.arange(1, CHUNKS * PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(found: np.ndarray) -> np.ndarray:
    """The b-bit MinHash values of a set of hashes, one row for each chunk."""
    least = np.full(len(SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 2048):
        np.minimum(least, (found[start : start + 2048, None] * SEEDS).min(axis=0), out=least)
    return (mix(least) & np.uint64((1 << BITS) - 1)).reshape(CHUNKS, PLACES)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """The keys of each signature: for every chunk, one for each place that may differ."""
    keys = np.empty((len(signatures), CHUNKS, PLACES), np.uint64)
    for out in range(PLACES):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(PLACES) + np.uint64(out + 1)
        for place in range(PLACES):
            if place != out:
                key = mix(key * MULTIPLIER + signatures[:, :, place])
        keys[:, :, out] = key
    return keys.reshape(len(signatures), -1)


def odd_sketch(found: np.ndarray) -> np.ndarray:
    """For each of 1,024 bits, whether an odd number of hashes falls on it."""
    bits = np.bincount((mix(found) % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(bits.astype(bool)).view(np.int64)


def shingle_index(documents: DataFrame, width: int) -> DataFrame:
    """For each document: doc_id, n_shingles, two hashes of the whole set, its sketch, and the keys of its signature (none for an empty set)."""

    def index(batches):
        for batch in batches:
            sets = [shingles(text, width) for text in values(batch.column(1))]
            sizes = np.array([len(s) for s in sets], np.int64)
            marks = [np.array([f(s) if len(s) else 0 for s in sets], np.uint64).view(np.int64) for f in (lambda s: s.sum(), lambda s: mix(s ^ MULTIPLIER).sum())]
            keys = chunk_keys(np.array([signature(s) for s in sets if len(s)], np.uint64).reshape(-1, CHUNKS, PLACES)).view(np.int64)
            bounds = np.concatenate(([0], np.cumsum(np.where(sizes > 0, keys.shape[1], 0)))).astype(np.int32)
            sketches = pa.array([odd_sketch(s) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), *map(pa.array, marks), sketches, pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys.reshape(-1)))], ["doc_id", "n_shingles", "mark1", "mark2", "sketch", "keys"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, "doc_id long, n_shingles long, mark1 long, mark2 long, sketch array<long>, keys array<long>")


def may_be_similar(x: str, y: str, percent: int) -> str:
    """SQL that is false only for pairs below the least similarity, from the set sizes and sketches of x and y."""
    apart = " + ".join(f"bit_count({x}.sketch[{k}] ^ {y}.sketch[{k}])" for k in range(SKETCH_WORDS))
    sizes = f"100 * least({x}.n_shingles, {y}.n_shingles) >= {percent} * greatest({x}.n_shingles, {y}.n_shingles)"
    return f"{sizes} AND {100 + percent} * ({apart}) <= {100 - percent} * ({x}.n_shingles + {y}.n_shingles)"


def similar(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets have at least ``percent`` of their union in common."""

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        found, last, one = [], None, None
        for x, y in zip(values(left), values(right), strict=True):
            if last is None or len(x) != len(last) or not np.array_equal(x, last):
                last, one = x, shingles(x, width)
            two = shingles(y, width)
            common = len(one) + len(two) - len(np.union1d(one, two))
            found.append(100 * common >= percent * (len(one) + len(two) - common) > 0)
        return pa.array(found, pa.bool_())

    pairs = pairs.checkpoint()
    texts = select_ids(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))).dropDuplicates(["doc_id"]).checkpoint()
    left, right = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return pairs.join(right, "b").join(left, "a").filter(alike("text_a", "text_b")).select("a", "b")


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: (doc_id, n_shingles, component_id, kept).

    Documents are linked if their sets of ``width``-word shingles have at least ``percent`` of
    their union in common; ``component_id`` is the smallest doc_id that links reach, and that
    document is kept. Null, empty and blank texts have no shingles and are linked with nothing.
    Rows of one doc_id are taken for copies of one document. A row whose doc_id is null gets the
    group of its text, or else a null group, and in that case is kept.

    Equal sets are taken together first. Every document is then compared with the first one under
    each of its keys, which joins nearly all of a group at once. What is left, pairs under one key
    whose documents are still in different groups, is compared in full.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    index = shingle_index(documents, width).checkpoint()
    same = ["n_shingles", "mark1", "mark2"]
    classes = index.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")).filter("id IS NOT NULL").checkpoint()
    firsts = select_ids(index, classes.select(F.col("id").alias("doc_id"))).withColumnRenamed("doc_id", "id")
    profiles = firsts.select("id", "n_shingles", "sketch")

    entries = firsts.select("id", F.explode("keys").alias("key"))
    heads = entries.groupBy("key").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head < last").select("key", "head").checkpoint()
    shared = entries.join(heads, "key").checkpoint()
    pairs = shared.filter("id > head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    x, y = profiles.alias("x"), profiles.alias("y")
    pairs = pairs.join(x, F.col("a") == F.col("x.id")).join(y, F.col("b") == F.col("y.id")).filter(may_be_similar("x", "y", percent)).select("a", "b")
    links = similar(pairs, documents, width, percent).checkpoint()
    groups = connected_components(links).checkpoint()

    grouped = shared.select("key", "id").join(groups, "id", "left").select("key", "id", F.coalesce("component_id", "id").alias("group"))
    open_keys = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low < high").select("key").checkpoint()
    left = grouped.join(open_keys, "key", "left_semi").join(profiles, "id").checkpoint()
    x, y = left.alias("x"), left.alias("y")
    rest = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.group") != F.col("y.group")) & F.expr(may_be_similar("x", "y", percent)))
    rest = rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    groups = connected_components(links.union(similar(rest, documents, width, percent))).checkpoint()

    classes = classes.join(groups, "id", "left").select(*same, F.coalesce("component_id", "id").alias("component_id")).checkpoint()
    grouped = index.select("doc_id", *same).join(classes, same, "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=2)


def keep_one_of_each(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    copies = near_duplicates(documents).filter("NOT kept").select("doc_id")
    return select_ids(documents, copies, drop=True).select(*documents.columns)
