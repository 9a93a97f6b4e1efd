"""Repeated passages of documents, found with enhanced suffix arrays.

Equal stretches of text pick equal anchors, so suffixes need to be sorted only where they begin at
an anchor, and only together with those of the same anchor: each task builds the suffix array of
some anchors. A stack scan over its common prefixes gives the tree of intervals; in each interval,
the same scan over what stands before the anchors finds where the left extensions part. Each node is
a maximal repeat with all its occurrences. Anchors whose whole surroundings are equal are taken
together before, so that sorted suffixes are those near the ends of repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.selection import SENT_IDS, select_ids, stored
from intakeflow.llm.text import BYTE_VALUES, INVERSE, MULTIPLIER, STRETCH, mix, powers, values

#: Bytes that an anchor covers.
ANCHOR = 32
#: A byte that UTF-8 never has: stands for what lies outside a document.
OUTSIDE = 255
#: Anchors with more different surroundings aren't sorted in one task but resolved stretch by stretch.
CROWDED = 100_000


def hashes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each start on."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[text] * powers(MULTIPLIER, len(text)))))
    return mix((sums[starts + length] - sums[starts]) * powers(INVERSE, len(text) + 1)[starts])


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places such that every stretch of ``length`` bytes holds one, and the hashes of the bytes there.

    A stretch's anchor is the first place with the smallest hash, so equal stretches have equal ones.
    """
    width = length - ANCHOR + 1
    places, marks = [], []
    for begin in range(0, len(text) - length + 1, STRETCH - length):
        part = text[begin : begin + STRETCH]
        found = hashes(part, np.arange(len(part) - ANCHOR + 1), ANCHOR)
        # The place is in the low bits. A window's minimum is that of one block's end or the next one's beginning.
        keys = found & ~np.uint64(STRETCH - 1) | np.arange(len(found), dtype=np.uint64)
        keys = np.pad(keys, (0, -len(keys) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
        ahead = np.minimum.accumulate(keys, axis=1).reshape(-1)
        behind = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].reshape(-1)
        n = len(found) - width + 1
        chosen = (np.minimum(behind[:n], ahead[width - 1 :][:n]) & np.uint64(STRETCH - 1)).astype(np.int64)
        chosen = chosen[np.append(True, chosen[1:] != chosen[:-1])]
        places.append(chosen + begin)
        marks.append(found[chosen])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(marks)[first]


def framed(text: np.ndarray, length: int) -> np.ndarray:
    """A text with room around it, so that the surroundings of an anchor at x begin at x."""
    return np.pad(text, (length - ANCHOR, length), constant_values=OUTSIDE)


def intervals(common: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """The tree of intervals of a sorted list: (common length, first, last) for every group that shares at least so much.

    ``common`` tells how much each entry shares with the one before it; its first value is not used.
    """
    stack: list[tuple[int, int]] = []
    for k in range(1, len(common) + 1):
        now = common[k] if k < len(common) else -1
        start = k - 1
        while stack and stack[-1][0] > now:
            length, start = stack.pop()
            yield length, start, k - 1
        if now >= least and (not stack or stack[-1][0] < now):
            stack.append((now, start))


def shared(rows: np.ndarray) -> np.ndarray:
    """How many leading bytes each row shares with the one before it."""
    same = (rows[1:] == rows[:-1]) & (rows[1:] != OUTSIDE)
    return np.append(0, np.where(same.all(axis=1), rows.shape[1], np.argmin(same, axis=1)))


def by_bytes(rows: np.ndarray) -> np.ndarray:
    """The order of rows of bytes."""
    return np.argsort(np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").reshape(-1), kind="stable")


def maximal_repeats(marks: np.ndarray, around: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Repeats of ``length`` bytes or more: (bytes before the anchor, bytes from it on, rows).

    ``around`` has the surroundings of an anchor in each row, ``marks`` the anchors' hashes. Rows
    come in groups that share exactly so much on either side.
    """
    before, after = around[:, : length - ANCHOR][:, ::-1], around[:, length - ANCHOR :]
    order = by_bytes(np.concatenate((marks.astype(">u8").view(np.uint8).reshape(-1, 8), after), axis=1))
    common = shared(after[order])
    common[1:][marks[order][1:] != marks[order][:-1]] = 0
    rank = np.empty(len(order), np.int64)
    rank[by_bytes(before)] = np.arange(len(order))
    for right, first, last in intervals(common.tolist(), ANCHOR):
        rows = order[first : last + 1]
        rows = rows[np.argsort(rank[rows])]
        for left, low, high in intervals(shared(before[rows]).tolist(), length - right):
            yield left, right, rows[low : high + 1]


def text_copies(documents: DataFrame) -> DataFrame:
    """For each document the first with the same text: (doc_id, first)."""
    marked = documents.select("doc_id", F.xxhash64("text").alias("m1"), F.hash("text").alias("m2"), F.octet_length("text").alias("size"))
    firsts = marked.groupBy("m1", "m2", "size").agg(F.min("doc_id").alias("first")).checkpoint()
    return marked.join(firsts, ["m1", "m2", "size"]).select("doc_id", "first").checkpoint()


def read_anchors(documents: DataFrame, length: int) -> DataFrame:
    """All anchors: (mark, around, doc_id, place), where ``around`` is a hash of all bytes that a repeat with the anchor can have within ``length``."""

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                docs, found = [], []
                for doc, text in zip(some.column(0).to_pylist(), values(some.column(1)), strict=True):
                    places, marks = anchors(text, length)
                    if len(places):
                        docs += [doc] * len(places)
                        found.append((marks, hashes(framed(text, length), places, 2 * length - ANCHOR), places))
                marks, around, places = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
                yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(around.view(np.int64)), pa.array(docs, pa.int64()), pa.array(places.astype(np.int32))], ["mark", "around", "doc_id", "place"])

    return documents.select("doc_id", "text").mapInArrow(run, "mark long, around long, doc_id long, place int")


def surroundings(documents: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes around given anchors (mark, doc_id, place): adds ``bytes``."""
    wanted = places.groupBy("doc_id").agg(F.collect_list("place").alias("places"), F.collect_list("mark").alias("marks")).checkpoint()
    size = wanted.agg(F.sum(F.size("places"))).first()[0] or 0

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 200):
                some = batch.slice(start, 200)
                rows = []
                for doc, text, *lists in zip(some.column(0).to_pylist(), values(some.column(1)), *(some.column(k).to_pylist() for k in (2, 3)), strict=True):
                    room = framed(text, length).tobytes()
                    rows += [(mark, doc, place, room[place : place + 2 * length - ANCHOR]) for place, mark in zip(*lists, strict=True)]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["mark", "doc_id", "place", "bytes"])

    return documents.select("doc_id", "text").join(F.broadcast(wanted) if size <= SENT_IDS else wanted, "doc_id").mapInArrow(run, "mark long, doc_id long, place int, bytes binary")


SPANS = "doc_id long, start int, end int"


def sorted_repeats(places: DataFrame, length: int) -> DataFrame:
    """Where the bytes around anchors repeat earlier ones: (doc_id, start, end), from the suffix array of each task's anchors."""

    def resolve(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        doc, place = rows["doc_id"].to_numpy(), rows["place"].to_numpy().astype(np.int64)
        around = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(len(rows), -1)
        age = np.empty(len(rows), np.int64)
        age[np.lexsort((place, doc))] = np.arange(len(rows))
        found, size = [], 0

        def spans():
            row, start, end = (np.concatenate(x) for x in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["doc_id", "start", "end"])

        for left, right, group in maximal_repeats(rows["mark"].to_numpy(), around, length):
            later = group[age[group] != age[group].min()]
            found.append((later, place[later] - left, place[later] + right))
            size += len(later)
            if size > 100_000:
                yield spans()
                found, size = [], 0
        if found:
            yield spans()

    def run(batches):
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, table]) if waiting else table
            marks = waiting["mark"].to_numpy()
            whole = int(np.searchsorted(marks, marks[-1])) if len(marks) else 0
            if whole >= 5000:
                yield from resolve(waiting.slice(0, whole))
                waiting = waiting.slice(whole)
        if waiting:
            yield from resolve(waiting)

    return places.repartition("mark").sortWithinPartitions("mark").mapInArrow(run, SPANS)


def crowded_repeats(places: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many surroundings for one task: every stretch with the anchor is looked up by its hash."""

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                some = batch.slice(start, 1000)
                docs, starts, found = [], [], []
                for doc, place, data in zip(*(c.to_pylist() for c in some.columns), strict=True):
                    data = np.frombuffer(data, np.uint8)
                    offsets = np.arange(length - ANCHOR + 1)
                    outside = np.append(0, np.cumsum(data == OUTSIDE))
                    offsets = offsets[outside[offsets + length] == outside[offsets]]
                    docs += [doc] * len(offsets)
                    starts.append(offsets + place - (length - ANCHOR))
                    found.append(np.stack((hashes(data, offsets, length), hashes(data[::-1], len(data) - length - offsets, length))).view(np.int64))
                one, two = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(docs, pa.int64()), pa.array(np.concatenate(starts).astype(np.int32) if starts else [], pa.int32())], ["one", "two", "doc_id", "start"])

    stretches = places.select("doc_id", "place", "bytes").mapInArrow(run, "one long, two long, doc_id long, start int")
    firsts = stretches.groupBy("one", "two").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1").select("one", "two", "first").checkpoint()
    return stretches.join(firsts, ["one", "two"]).filter("struct(doc_id, start) <> first").select("doc_id", "start", (F.col("start") + length).alias("end")).distinct()


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """Stretches of at least ``length`` bytes that also begin earlier, in documents with distinct texts: (doc_id, start, end).

    Together they cover every byte of every such stretch; they may overlap and may reach over a document's ends.
    """
    every = read_anchors(documents, length)
    marks = every.groupBy("mark").count().filter("count > 1").select("mark").checkpoint()
    every = every.join(F.broadcast(marks) if marks.count() <= SENT_IDS else marks, "mark")
    every = stored(every)
    firsts = stored(every.groupBy("mark", "around").agg(F.min(F.struct("doc_id", "place")).alias("first")))
    whole = every.join(firsts, ["mark", "around"]).filter("struct(doc_id, place) <> first")
    whole = whole.select("doc_id", (F.col("place") - (length - ANCHOR)).alias("start"), (F.col("place") + length).alias("end"))

    parted = firsts.groupBy("mark").count().filter("count > 1").select("mark", (F.col("count") > CROWDED).alias("crowded")).checkpoint()
    edges = firsts.join(parted, "mark").select("mark", "crowded", "first.*")
    few, many = (surroundings(documents, edges.filter(kind), length) for kind in ("NOT crowded", "crowded"))
    return whole.union(sorted_repeats(few, length)).union(crowded_repeats(many, length))


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Documents without the bytes that repeat earlier ones: (doc_id, n_bytes, n_removed, n_spans, kept).

    A byte goes if a stretch of ``length`` bytes that covers it also begins earlier, in a document
    with a smaller doc_id or before in the same one. ``kept`` has the bytes that stay, which may
    cut a character in two. Null texts count as empty. Rows without a doc_id stay whole; rows of
    one doc_id are taken for copies of one document.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    copies = text_copies(documents.filter("doc_id IS NOT NULL")).distinct()
    firsts = select_ids(documents, copies.filter("doc_id = first").select("doc_id")).filter(F.octet_length("text") >= length)
    # A span is one number, its start above its length, both shifted so that they are never negative.
    packed = ((F.col("start").cast("long") + length) * (1 << 31)) + (F.col("end") - F.col("start"))
    spans = repeated_spans(firsts, length).groupBy("doc_id").agg(F.collect_list(packed).alias("spans"))
    known = copies.filter("doc_id <> first").select("doc_id", F.array(F.lit((length << 31) + (1 << 31) - 1)).alias("spans")).union(spans)

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        result = []
        for text, row in zip(values(texts), spans, strict=True):
            gone = np.zeros(len(text), bool)
            if row.is_valid and len(text) >= length:
                start, size = np.divmod(row.values.to_numpy(), 1 << 31)
                steps = np.zeros(len(text) + 1, np.int64)
                np.add.at(steps, np.clip(start - length, 0, len(text)), 1)
                np.add.at(steps, np.clip(start - length + size, 0, len(text)), -1)
                gone = np.cumsum(steps[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            result.append({"n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": runs, "kept": text[~gone].tobytes()})
        return pa.array(result, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    known = stored(known)
    if known.count() <= SENT_IDS:
        # Only texts with spans have to move to them.
        ids = known.select("doc_id")
        others = select_ids(documents, ids, drop=True).withColumn("spans", F.lit(None).cast("array<long>"))
        found = select_ids(documents, ids).join(known, "doc_id").union(others.select("doc_id", "text", "spans"))
    else:
        found = documents.join(known, "doc_id", "left")
    return found.select("doc_id", cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
