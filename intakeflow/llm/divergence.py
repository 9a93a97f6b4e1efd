"""Finds out how the sources of each language differ in the words they use.

Each language keeps the terms of at least ``MIN_DOCUMENTS`` of its documents. A source gives each of
them a share p, in billionths, from its add-one smoothed count. How far a source with shares p
departs from one with shares q is the sum of (p - q)^2 / q over all terms.

The terms of a language are dealt into shards. In each shard every source has a segment tree over the
terms, whose leaves hold the source's counts. Trees are hash-consed: subtrees with equal counts are one
node, within a source and across sources, so the long stretches of terms that a source lacks cost next
to nothing. Two trees are compared by walking them together from their roots. Each pair of nodes is
priced once for a pair of sources, however often it occurs. Prices add up over shards.

Null texts, languages and sources count as empty ones. Documents are counted row by row, so repeated rows
count again. Columns other than text, lang and source are not read.
"""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.llm.selection import stored
from intakeflow.llm.text import values

MIN_DOCUMENTS = 3
TOP_TERMS = 200
BILLION = 1_000_000_000
#: Counts in a shard, about: its terms times the sources.
CELLS = 1 << 18
#: Distinct terms and sources that a task counts before it hands the counts on.
COUNTED = 300_000
#: Letters are A-Z (as a-z), a-z and all characters beyond ASCII; anything else parts terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count(batches):
    """Occurrences and documents of each term in each language and source; one term may come several times."""
    found, documents = Counter(), Counter()

    def counted():
        keys = list(found)
        columns = [pa.array([k[i] for k in keys], pa.binary() if i == 2 else pa.string()) for i in range(3)]
        rows = pa.RecordBatch.from_arrays([*columns[:2], columns[2].cast(pa.string()), pa.array(found.values(), pa.int64()), pa.array([documents[k] for k in keys], pa.int64())], ["lang", "source", "term", "n", "documents"])
        found.clear()
        documents.clear()
        return rows

    for batch in batches:
        langs, sources = (batch.column(name).to_pylist() for name in ("lang", "source"))
        for lang, source, text in zip(langs, sources, values(batch.column("text")), strict=True):
            terms = Counter(text.tobytes().translate(LETTERS).split())
            for term, n in terms.items():
                found[lang, source, term] += n
                documents[lang, source, term] += 1
            if len(found) > COUNTED:
                yield counted()
    yield counted()


def term_counts(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The terms that each language keeps: (lang, term, counts), with the sources that have the term and their counts."""
    read = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = read.mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    counts = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    kept = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("counts"), F.sum("documents").alias("documents"))
    return kept.filter(F.col("documents") >= min_documents).drop("documents")


def share(count: int, total: int, terms: int) -> int:
    """The smoothed share of a term in billionths; exact for counts of any size."""
    return 1 + BILLION * (count + 1) // (total + terms)


def hash_cons(counts: np.ndarray) -> list[np.ndarray]:
    """The segment trees of all rows of ``counts``, from the leaves' parents to the roots.

    The number of columns is a power of two. Each level has, for each of its nodes, its two children on the level
    below; the leaves' level has the counts themselves. The last array has the root of each row.
    """
    leaves, nodes = np.unique(counts, return_inverse=True)
    levels, nodes = [leaves], nodes.reshape(counts.shape)
    while nodes.shape[1] > 1:
        pairs, inverse = np.unique(nodes[:, ::2] * np.int64(nodes.max() + 1) + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack(np.divmod(pairs, nodes.max() + 1), axis=1))
        nodes = inverse.reshape(nodes.shape[0], -1)
    return [*levels, nodes[:, 0]]


def compare(trees: list[np.ndarray], shares: np.ndarray, a: int) -> np.ndarray:
    """How far source ``a`` departs from each source, itself included, over one shard.

    ``shares`` has the share of each source (row) for each distinct count (column). The tree of ``a`` and the others
    are walked together, level by level; a pair of nodes that two sources have met before is not followed again.
    """
    *levels, roots = trees
    others, mine, theirs, ups = np.arange(len(roots)), np.full(len(roots), roots[a]), roots, []
    for children in levels[:0:-1]:
        width = int(children.max()) + 1
        sides = [(others * width + children[mine, side]) * width + children[theirs, side] for side in (0, 1)]
        pairs, inverse = np.unique(np.concatenate(sides), return_inverse=True)
        ups.append(inverse)
        pairs, theirs = np.divmod(pairs, width)
        others, mine = np.divmod(pairs, width)
    prices = price(shares[a, mine], shares[others, theirs])
    for inverse in reversed(ups):
        prices = prices[inverse].reshape(2, -1).sum(axis=0)
    return prices


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What each term adds. Shares are a billion at most, so squares fit; padding has no share and no price."""
    return (p - q) ** 2 // np.maximum(q, 1)


def _compare_shard(terms: pa.Table, language: pa.Table) -> pa.Table:
    """Prices one shard of a language's terms: (source, part, item, value)."""
    found = []
    if terms.num_rows and language.num_rows:
        sources, totals = (language.column("totals").combine_chunks().values.field(k) for k in (0, 1))
        kept, names = language.column("n_terms")[0].as_py(), sources.to_pylist()
        lists = terms.column("counts").combine_chunks()
        column = np.repeat(np.arange(terms.num_rows), pc.list_value_length(lists).to_numpy())
        counts = np.zeros((len(names), 1 << (terms.num_rows - 1).bit_length()), np.int64)
        counts[:, terms.num_rows :] = -1
        flat = lists.flatten()
        np.add.at(counts, (pc.index_in(flat.field(0), sources).to_numpy(), column), flat.field(1).to_numpy())
        every = terms.column("n").to_numpy()
        # Terms with like counts lie side by side, so that more subtrees are equal.
        order = np.argsort(every, kind="stable")
        counts[:, : len(order)] = counts[:, order]
        every, items = every[order], terms.column("term").take(pa.array(order))
        trees = hash_cons(counts)
        shares = np.array([[0 if n < 0 else share(n, total, kept) for n in trees[0].tolist()] for total in totals.to_pylist()])
        all_counts, place = np.unique(every, return_inverse=True)
        usual = np.array([share(n, sum(totals.to_pylist()), kept) for n in all_counts.tolist()])[place]
        for a, name in enumerate(names):
            found += [(name, "pair", other, value) for other, value in zip(names, compare(trees, shares, a).tolist(), strict=True) if other != name]
            p = shares[a, np.searchsorted(trees[0], counts[a, : len(order)])]
            more = np.flatnonzero((counts[a, : len(order)] > 0) & (p > usual))
            values_ = price(p[more], usual[more]).tolist()
            best = heapq.nsmallest(TOP_TERMS, zip((-v for v in values_), (t.encode() for t in items.take(pa.array(more)).to_pylist()), strict=True))
            found += [(name, "term", term.decode(), -value) for value, term in best]
    lang = language.column("lang")[0].as_py() if language.num_rows else None
    return pa.Table.from_pylist([dict(zip(("lang", "source", "part", "item", "value"), (lang, *row), strict=True)) for row in found], schema=SCHEMA)


SCHEMA = pa.schema([(name, pa.string()) for name in ("lang", "source", "part", "item")] + [("value", pa.int64())])


def source_divergence(documents: DataFrame) -> DataFrame:
    """How far each source of a language departs from each other one, and the terms it overuses most.

    Columns: lang, source, part, item, value and rank. In part ``pair``, item is another source of the language and
    value how far this one departs from it; 0 if the language keeps no terms. In part ``term``, item is one of the
    ``TOP_TERMS`` terms that add most to the source's departure from its whole language, of those it uses more.
    """
    kept = stored(term_counts(documents).withColumn("n", F.aggregate("counts", F.lit(0).cast("long"), lambda n, x: n + x["n"])))
    groups = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    totals = groups.join(totals, ["lang", "source"], "left").groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", F.coalesce("n", F.lit(0)).alias("n")))).alias("totals"))
    languages = totals.join(kept.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").checkpoint()

    n_terms, n_sources = languages.agg(F.sum("n_terms"), F.max(F.size("totals"))).first()
    shards = 1 + (n_terms or 0) * (n_sources or 0) // CELLS
    dealt = kept.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)))
    each = languages.filter("n_terms > 0").withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = dealt.groupBy("lang", "shard").cogroup(each.groupBy("lang", "shard")).applyInArrow(_compare_shard, "lang string, source string, part string, item string, value long")

    # Every pair is there, with or without terms to compare.
    pairs = languages.select("lang", F.explode("totals.source").alias("source"), "totals").select("lang", "source", F.lit("pair").alias("part"), F.explode("totals.source").alias("item"), F.lit(0).cast("long").alias("value"))
    found = found.union(pairs.filter("item <> source")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return found.withColumn("rank", rank).filter((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of the documents table differ in their words."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
