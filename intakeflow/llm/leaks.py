"""Benchmark decontamination: finds benchmark passages in documents, edits allowed.

By the q-gram lemma, a stretch of text that is ``k`` edits away from a passage of ``m`` characters
shares at least ``m + 1 - q * (k + 1)`` q-grams with it, all near one diagonal. Shared q-grams are
counted in overlapping bands of diagonals, and bands that reach the bound are aligned.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.selection import free_name, select_ids
from intakeflow.llm.text import LOWER, SPACE, values

Q = 8
#: Items are searched in passages of so many bytes, each half a passage after the one before.
PASSAGE = 100
#: Items with fewer bytes only count if they stand in a text as they are, apart from other words.
LEAST = 40
#: Edits allowed for each byte of a passage.
EDIT_RATE = 0.06
#: Benchmark bytes searched in one pass over the documents; a larger benchmark takes more passes. An index takes
#: about forty times as much memory.
PASS_BYTES = 4 << 20
TABLE_BITS = 22
STRETCH = 1 << 18
#: Bytes of words: letters, digits and all beyond ASCII.
WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
FOLD = np.where(SPACE, np.uint8(32), LOWER)


def qgrams(text: np.ndarray) -> np.ndarray:
    """The eight bytes that begin at each place of a text, as two halves of four."""
    codes = text.astype(np.uint32)
    for width in (1, 2):
        codes = codes[:-width] | (codes[width:] << np.uint32(8 * width))
    return np.stack((codes[:-4], codes[4:]))


def slot(codes: np.ndarray) -> np.ndarray:
    return (codes[0] * np.uint32(0x9E3779B1) + codes[1] * np.uint32(0x85EBCA77)) >> np.uint32(32 - TABLE_BITS)


def joined(codes: np.ndarray) -> np.ndarray:
    return (codes[0].astype(np.uint64) << np.uint64(32)) | codes[1]


class PassageIndex:
    """The q-grams of all passages of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.item, self.text = [], []
        self.tiny: list[tuple[int, re.Pattern]] = []
        for item, text in items:
            folded = FOLD[np.frombuffer((text or "").encode(), np.uint8)]
            if 0 < len(folded) < Q:
                self.tiny.append((item, re.compile(rb"(?<![0-9A-Za-z\x80-\xff])" + re.escape(folded.tobytes()) + rb"(?![0-9A-Za-z\x80-\xff])")))
            elif len(folded):
                last = max(0, len(folded) - PASSAGE)
                for start in sorted({*range(0, last, PASSAGE // 2), last}):
                    self.item.append(item)
                    self.text.append(folded[start : start + PASSAGE])
        codes = [qgrams(text) for text in self.text]
        sizes = [c.shape[1] for c in codes]
        halves = np.concatenate(codes, axis=1) if codes else np.zeros((2, 0), np.uint32)
        found = joined(halves)
        order = np.argsort(found, kind="stable")
        self.passage = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        self.offset = np.concatenate([np.arange(size, dtype=np.uint8) for size in sizes] or [np.zeros(0, np.uint8)])[order]
        self.codes, first = np.unique(found[order], return_index=True)
        self.first, self.count = first.astype(np.int32), np.diff(np.append(first, len(found))).astype(np.int32)
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[slot(halves)] = True
        length = np.array([len(t) for t in self.text], np.int64)
        self.edits = np.where(length < LEAST, 0, length * EDIT_RATE).astype(np.int64)
        self.bound = np.maximum(1, length + 1 - Q * (self.edits + 1))
        self.band = int(self.edits.max(initial=0)) + 1
        # A match spreads its shared q-grams over few windows of the shortest span, so one of them has this many.
        span = length + self.edits
        self.window = int(span.min(initial=PASSAGE))
        self.dense = int(-(-self.bound // -(-span // self.window)).min(initial=PASSAGE))

    def regions(self, text: np.ndarray) -> list[tuple[int, int]]:
        """Passages and the diagonals from which on they may lie in the text, near which enough q-grams are shared."""
        if len(text) < Q or not len(self.codes):
            return []
        codes = qgrams(text)
        known = self.known[slot(codes)]
        seen = np.concatenate((np.zeros(self.window, np.int32), np.cumsum(known, dtype=np.int32)))
        dense = np.flatnonzero(seen[self.window :] - seen[: -self.window] >= self.dense)
        if not len(dense):
            return []
        at = np.flatnonzero(known)
        after = dense[np.minimum(np.searchsorted(dense, at - 2 * PASSAGE), len(dense) - 1)]
        at = at[np.abs(after - at) <= 3 * PASSAGE]
        codes = joined(codes[:, at])
        code = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        same = self.codes[code] == codes
        at, code = at[same], code[same]
        n = self.count[code]
        hit = np.repeat(self.first[code] - np.cumsum(n) + n, n) + np.arange(n.sum())
        passage, diagonal = self.passage[hit].astype(np.int64), np.repeat(at, n) - self.offset[hit] + PASSAGE
        # Diagonals of one match spread over band - 1 at most: one of two overlapping bands has them all.
        wide = len(text) // self.band + 2 * PASSAGE + 4
        band = passage * wide + diagonal // self.band
        bands, shared = np.unique(np.concatenate((band, band - 1)), return_counts=True)
        enough = shared >= self.bound[np.clip(bands // wide, 0, len(self.text) - 1)]
        return [(int(b // wide), int(b % wide) * self.band - PASSAGE) for b in bands[enough]]

    def align(self, text: np.ndarray, passage: int, diagonal: int) -> tuple[int, int, int] | None:
        """Fewest edits between the passage and a stretch that begins near a diagonal, with its start and end; None beyond the budget."""
        want, budget = self.text[passage], int(self.edits[passage])
        low = max(0, diagonal - budget)
        have = text[low : diagonal + 2 * self.band + len(want) + budget]
        if len(want) < LEAST:
            start = max(0, diagonal)
            apart = [text[k : k + 1] for k in (start - 1, start + len(want)) if k >= 0]
            same = np.array_equal(text[start : start + len(want)], want) and not any(len(c) and WORD[c[0]] for c in apart)
            return (0, start, start + len(want)) if same else None
        exact = have.tobytes().find(want.tobytes())
        if exact >= 0:
            return 0, low + exact, low + exact + len(want)
        width = len(have) + 1
        along = np.arange(width)
        cost, start = np.zeros(width, np.int64), along
        for byte in want:
            step = np.concatenate(([cost[0] + 1], np.minimum(cost[:-1] + (have != byte), cost[1:] + 1)))
            came = np.concatenate(([start[0]], np.where(cost[:-1] + (have != byte) <= cost[1:] + 1, start[:-1], start[1:])))
            best = np.minimum.accumulate((step - along) * width + (width - 1 - along))
            source = width - 1 - best % width
            cost, start = step[source] + along - source, came[source]
        end = int(np.argmin(cost))
        return (int(cost[end]), low + int(start[end]), low + end) if cost[end] <= budget else None

    def search(self, text: np.ndarray) -> dict[int, tuple[int, int, int]]:
        """For each item found in a text: fewest edits of a passage, and the first and last byte covered by its passages."""
        found: dict[int, tuple[int, int, int]] = {}
        text = FOLD[text]
        for begin in range(0, max(1, len(text)), STRETCH):
            part = text[begin : begin + STRETCH + 2 * PASSAGE]
            for passage, diagonal in self.regions(part):
                if match := self.align(part, passage, diagonal):
                    edits, start, end = match[0], match[1] + begin, match[2] + begin
                    old = found.get(self.item[passage], (edits, start, end))
                    found[self.item[passage]] = (min(old[0], edits), min(old[1], start), max(old[2], end))
        for item, pattern in self.tiny:
            if match := pattern.search(text.tobytes()):
                found[item] = 0, match.start(), match.end()
        return found


def passage_indexes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Indexes of all benchmark items, each of a bounded size. Each is released when the next one is asked for."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    dealt = benchmark.select("item_id", "text", F.pmod(F.xxhash64("item_id"), F.lit(passes)).alias("pass"))
    for k in range(passes):
        index = benchmark.sparkSession.sparkContext.broadcast(PassageIndex([(r["item_id"], r["text"]) for r in dealt.filter(F.col("pass") == k).collect()]))
        yield index
        index.destroy()


def search_all(benchmark: DataFrame, search: Callable[[Broadcast], DataFrame]) -> DataFrame:
    """What ``search`` finds with each index in turn, stored before the index is released."""
    found = [search(index).checkpoint() for index in passage_indexes(benchmark)]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents: (doc_id, item_id, edits, start_byte, end_byte).

    An item counts as found if a passage of it (the whole item, if shorter) lies in the text with
    at most six edits in a hundred bytes; letter case of A-Z and kinds of white space don't
    matter. An item of fewer than 40 bytes must be there exactly and as words of its own. Null and empty
    texts and items match nothing. Repeated rows are searched each by itself.
    """
    schema = "doc_id long, item_id long, edits int, start_byte long, end_byte long"

    def search(index: Broadcast) -> DataFrame:
        def run(batches):
            for batch in batches:
                rows = [(i, item, *m) for i, text in zip(batch.column(0).to_pylist(), values(batch.column(1)), strict=True) for item, m in index.value.search(text).items()]
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["doc_id", "item_id", "edits", "start_byte", "end_byte"])

        return texts.mapInArrow(run, schema)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return search_all(benchmark, search)


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents in which no benchmark item is found, with all their columns.

    Texts with leaks are told by two hashes, so rows with a null or repeated doc_id are judged by their own text.
    """
    mark = free_name(documents, "mark")
    marked = documents.withColumn(mark, F.struct(F.xxhash64("text"), F.hash("text")))

    def leaking(index: Broadcast) -> DataFrame:
        @F.arrow_udf("boolean")
        def found(text: pa.Array) -> pa.Array:
            return pa.array([bool(index.value.search(t)) for t in values(text)], pa.bool_())

        return marked.filter(found("text")).select(mark)

    return select_ids(marked, search_all(benchmark, leaking), drop=True, key=mark).drop(mark)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents without benchmark passages."""
    return drop_leaks(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
