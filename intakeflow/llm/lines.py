"""Line de-duplication with a log-template tree.

Lines fall into leaves of a tree of fixed depth: by their number of tokens, then by their leading
tokens. In a leaf, tokens that recur at their place are constants and all others are fields, so
lines that differ only in dates, names or counts share a template. A template that occurs in
several documents is boilerplate, and is kept only in the first of them. So is a line of any length that
several documents have token for token (for longer lines, two are enough), unless it has no letter or digit: closing braces and rules are structure.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.selection import free_name, select_ids, stored
from intakeflow.llm.text import MULTIPLIER, mix, values, words

#: Leading tokens that choose the leaf.
DEPTH = 3
#: A template, and each of its constants, occurs in so many documents at least.
DOCUMENTS = 5
#: Share of a template's tokens that must be constants.
CONSTANT = 0.6
#: Lines with fewer tokens carry too little to be called a template with fields; they recur only as a whole.
#: Others are hardly ever the same by chance, so that two documents with such a line are enough.
TOKENS = 5
#: Up to so many leaves are sent to every task; beyond, lines are joined by leaf.
SENT_LEAVES = 5_000_000
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
FIELD = np.uint64(1)


class Lines:
    """The lines of a text that have a letter or digit.

    ``tokens`` has the hashes of all tokens, those with a digit being fields from the start;
    ``first`` and ``count`` tell which are a line's. ``leaf`` follows from a line's number of tokens and
    the leading ones, ``mark`` from all its tokens in order, ``exact`` from these with their digits.
    ``line`` is its number in the text.
    """

    def __init__(self, text: np.ndarray):
        exact, start, stop = words(text)
        self.ends = np.append(np.flatnonzero(text == 10), len(text))
        digits = np.concatenate(([0], np.cumsum(DIGIT[text])))
        letters = np.concatenate(([0], np.cumsum(DIGIT[text] | LETTER[text])))
        self.tokens = np.where(digits[stop] > digits[start], FIELD, exact)
        line = np.searchsorted(self.ends, start)
        self.line, self.first, self.count = np.unique(line, return_index=True, return_counts=True)
        place = np.arange(len(line)) - np.repeat(self.first, self.count)
        weights = (place * 2 + 1).astype(np.uint64)
        self.mark, self.exact = (mix(np.add.reduceat(x * weights, self.first) if len(line) else x).view(np.int64) for x in (self.tokens, exact))
        said = np.add.reduceat(letters[stop] - letters[start], self.first) > 0 if len(line) else np.zeros(0, bool)
        self.line, self.first, self.count, self.mark, self.exact = (x[said] for x in (self.line, self.first, self.count, self.mark, self.exact))
        leaf = self.count.astype(np.uint64)
        for k in range(DEPTH):
            leaf = mix(leaf * MULTIPLIER + self.tokens[self.first + np.minimum(k, self.count - 1)])
        self.leaf = leaf.view(np.int64)


def read_lines(documents: DataFrame, tokens: bool) -> DataFrame:
    """The distinct lines of each text: (doc_id, leaf, line, exact, long), and their token hashes on request.

    ``leaf`` is null for lines with too few tokens for a template, and for those that differ from an earlier one of the text in digits only.
    """
    names = ["doc_id", "leaf", "line", "exact", "long", "tokens"]

    def run(batches):
        for batch in batches:
            for begin in range(0, len(batch), 1000):
                some = batch.slice(begin, 1000)
                docs, leaves, barred, marks, exact, long, hashes = [], [], [], [], [], [], []
                for doc, text in zip(some.column(0).to_pylist(), values(some.column(1)), strict=True):
                    lines = Lines(text)
                    _, distinct = np.unique(lines.exact, return_index=True)
                    _, fresh = np.unique(lines.mark[distinct], return_index=True)
                    other = np.ones(len(distinct), bool)
                    other[fresh] = lines.count[distinct][fresh] < TOKENS
                    if tokens:
                        distinct, other = distinct[~other], other[~other]
                        hashes += [lines.tokens[lines.first[k] : lines.first[k] + lines.count[k]].view(np.int64) for k in distinct]
                    docs += [doc] * len(distinct)
                    leaves.append(lines.leaf[distinct])
                    barred.append(other)
                    marks.append(lines.mark[distinct])
                    exact.append(lines.exact[distinct])
                    long.append(lines.count[distinct] >= TOKENS)
                columns = [pa.array(docs, pa.int64()), pa.array(np.concatenate(leaves), mask=np.concatenate(barred)), pa.array(np.concatenate(marks)), pa.array(np.concatenate(exact)), pa.array(np.concatenate(long))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(hashes if tokens else [None] * len(docs), pa.list_(pa.int64()))], names)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, leaf long, line long, exact long, long boolean, tokens array<long>").select(names if tokens else names[:5])


def templates(documents: DataFrame, found: DataFrame, least: int = DOCUMENTS) -> DataFrame:
    """The template of every line that may recur: (leaf, line, template). ``found`` has the lines of the documents."""
    found = found.filter("leaf IS NOT NULL")
    leaves = found.groupBy("leaf").count().filter(F.col("count") >= least).select("leaf").checkpoint()
    leaves = F.broadcast(leaves) if leaves.count() <= SENT_LEAVES else leaves
    distinct = found.join(leaves, "leaf", "left_semi").groupBy("leaf", "line").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).checkpoint()
    holders = select_ids(documents, distinct.select("doc_id"))
    lines = read_lines(holders, tokens=True).join(distinct, ["doc_id", "leaf", "line"]).dropDuplicates(["leaf", "line"]).select("leaf", "line", "tokens", "n").checkpoint()
    tokens = lines.select("leaf", "line", "n", F.posexplode("tokens").alias("place", "token"))
    constants = tokens.groupBy("leaf", "place", "token").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).filter(F.col("token") != int(FIELD)).select("leaf", "place", "token", F.lit(1).alias("constant")).checkpoint()
    marked = tokens.drop("n").join(constants, ["leaf", "place", "token"], "left")
    kept = F.when(F.col("constant") == 1, F.xxhash64("place", "token") % (1 << 40))
    found = marked.groupBy("leaf", "line").agg(F.sum(kept).alias("template"), F.count("constant").alias("constants"), F.count("*").alias("size"))
    return found.filter(F.col("constants") >= CONSTANT * F.col("size")).select("leaf", "line", F.xxhash64("leaf", "template").alias("template"))


def drop_recurring_lines(documents: DataFrame, least: int = DOCUMENTS) -> DataFrame:
    """Documents without the lines that occur, as a whole or by their template, in ``least`` documents or more, but for the first of these.

    Lines with enough tokens for a template recur as a whole from two documents on.

    Adds ``n_lines`` and ``n_dropped``, with an underscore at the end if documents have such columns. Null texts stay null, empty ones empty; rows without a
    doc_id keep all lines. Lines end at a line feed; the rest of a text is unchanged.
    """
    known = documents.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    lines = stored(read_lines(known, tokens=False))
    kinds = templates(known, lines, least).checkpoint()
    same = lines.groupBy("exact").agg(F.count("*").alias("n"), F.when(F.bool_or("long"), 2).otherwise(least).alias("least")).filter("n >= least").select("exact", "least").checkpoint()
    whole = lines.join(same, "exact").select("doc_id", F.col("exact").alias("line"), F.col("exact").alias("template"), "least")
    found = lines.join(kinds, ["leaf", "line"]).select("doc_id", "line", "template", F.lit(least).alias("least")).union(whole).checkpoint()
    recurring = found.select("template", "least", "doc_id").distinct().groupBy("template", "least").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n >= least").checkpoint()
    dropped = found.join(recurring.drop("least"), "template").filter("doc_id <> first").groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))

    @F.arrow_udf("struct<text:string,n_lines:int,n_dropped:int>")
    def clean(texts: pa.Array, marks: pa.Array) -> pa.Array:
        result = []
        for known, text, drop in zip(texts.is_valid().to_pylist(), values(texts), marks.to_pylist(), strict=True):
            n, gone = int((text == 10).sum()) + 1 if len(text) else 0, ()
            left = bytes(text)
            if drop:
                lines = Lines(text)
                gone = set(lines.line[np.isin(lines.mark, drop) & (lines.count >= TOKENS) | np.isin(lines.exact, drop)].tolist())
                left = b"\n".join(line for k, line in enumerate(left.split(b"\n")) if k not in gone)
            result.append({"text": left.decode() if known else None, "n_lines": n, "n_dropped": len(gone)})
        return pa.array(result, pa.struct([("text", pa.string()), ("n_lines", pa.int32()), ("n_dropped", pa.int32())]))

    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), "text")
    joined = rows.join(dropped, F.col("id") == F.col("doc_id"), "left").select("row", clean("text", "dropped").alias("clean"))
    columns = [F.col("clean.text") if c.lower() == "text" else F.col("row")[c].alias(c) for c in documents.columns]
    return joined.select(*columns, *(F.col(f"clean.{name}").alias(free_name(documents, name)) for name in ("n_lines", "n_dropped")))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
