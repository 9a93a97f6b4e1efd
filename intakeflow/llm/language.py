"""Language identification by segmentation-marginalised unigrams.

Each language has its own probabilities over the pieces of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found with the forward algorithm;
probabilities are fitted by expectation maximisation over the same sums.
"""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.llm.selection import select_ids
from intakeflow.llm.text import MULTIPLIER, powers
from intakeflow.llm.tokens import tokenizer_path

#: Words are scored in stretches of so many bytes, so longer pieces never occur.
STRETCH = 32
#: The model is fitted on so many documents of each language.
SAMPLE_DOCUMENTS = 300
#: What each byte multiplies a probability by while it is worked with, so that products over a stretch neither vanish nor overflow.
SCALE = 2.0**16
ROUNDS = 4
UNKNOWN = "und"
#: Log probabilities kept for words met before.
KEPT_VALUES = 2_000_000


def vocabulary(tokenizer_file: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary that fit a stretch, and all single bytes."""
    with open(tokenizer_file, encoding="utf-8") as f:
        pieces = json.load(f)["model"]["vocab"]
    # Byte-level vocabularies write visible Latin-1 bytes as themselves and the others as characters from 256 on.
    shown = {b for span in ((33, 127), (161, 173), (174, 256)) for b in range(*span)}
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    found = {bytes(byte_of[c] for c in piece) for piece in pieces if all(c in byte_of for c in piece)}
    return sorted({p for p in found if 0 < len(p) <= STRETCH} | {bytes([b]) for b in range(256)})


def stretches(word: str) -> list[bytes]:
    """A word with the space before it, in pieces that can be scored at once."""
    data = b" " + word.encode()
    return [data[k : k + STRETCH] for k in range(0, len(data), STRETCH)]


class PieceModel:
    """Probabilities of pieces in each language."""

    def __init__(self, pieces: list[bytes]):
        sizes = np.array([len(p) for p in pieces])
        self.longest = int(sizes.max())
        codes = np.zeros(len(pieces), np.uint64)
        for k in range(self.longest):
            more = np.flatnonzero(sizes > k)
            codes[more] = codes[more] * MULTIPLIER + np.array([pieces[i][k] + 1 for i in more.tolist()], np.uint64)
        self.scale = np.append(SCALE**sizes, 0.0)[:, None]
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        # Most stretches of a word are no piece, which the first bits of their codes tell.
        self.likely = np.zeros(1 << 20, bool)
        self.likely[codes >> np.uint64(44)] = True
        self.languages: list[str] = []
        self.p = np.zeros((len(pieces) + 1, 0))

    def cuts(self, words: list[bytes]) -> np.ndarray:
        """For each word, end and length, the piece that ends there; the last number stands for none."""
        width = max(map(len, words), default=0)
        data = np.zeros((len(words), width), np.uint64)
        for row, word in enumerate(words):
            data[row, : len(word)] = np.frombuffer(word, np.uint8)
        sizes = np.array([len(w) for w in words])
        longest = min(width, self.longest)
        found = np.full((width, longest, len(words)), len(self.codes), np.int32)
        # A piece's code follows from those of the beginnings before and after it.
        codes = np.zeros((width + 1, len(words)), np.uint64)
        for end in range(width):
            codes[end + 1] = codes[end] * MULTIPLIER + data[:, end] + np.uint64(1)
        for size in range(1, longest + 1):
            code = codes[size:] - codes[: width + 1 - size] * powers(MULTIPLIER, size + 1)[size]
            ends, rows = np.nonzero(self.likely[code >> np.uint64(44)] & (np.arange(size, width + 1)[:, None] <= sizes))
            code = code[ends, rows]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            same = self.codes[at] == code
            found[ends[same] + size - 1, size - 1, rows[same]] = self.order[at[same]]
        return found

    def used(self, cuts: np.ndarray) -> tuple[list[int], list[int]]:
        """Ends and lengths (less one) at which any word has a piece, in order of ends."""
        return tuple(x.tolist() for x in np.nonzero((cuts < len(self.codes)).any(axis=2)))

    def forward(self, cuts: np.ndarray, p: np.ndarray) -> np.ndarray:
        """Scaled probability of every beginning of each word, over all its cuts: [length, word, language].

        With SCALE ** size times the probabilities of pieces, it is SCALE ** length times that of the beginning.
        """
        total = np.zeros((len(cuts) + 1, cuts.shape[2], p.shape[1]))
        total[0] = 1
        for end, size in zip(*self.used(cuts), strict=True):
            total[end + 1] += total[end - size] * p[cuts[end, size]]
        return total

    def score(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        parts = [stretches(w) for w in words]
        flat = [s for p in parts for s in p]
        order = sorted(range(len(flat)), key=lambda k: len(flat[k]))
        logs = np.empty((len(flat), self.p.shape[1]))
        for start in range(0, len(flat), 4096):
            rows = order[start : start + 4096]
            some = [flat[k] for k in rows]
            sizes = np.array([len(s) for s in some])
            total = self.forward(self.cuts(some), self.p * self.scale)
            logs[rows] = np.log(total[sizes, np.arange(len(some))]) - (np.log(SCALE) * sizes)[:, None]
        return np.add.reduceat(logs, np.cumsum([0, *map(len, parts[:-1])]), axis=0) if words else logs

    def fit(self, counts: dict[str, Counter]) -> None:
        """Learns from how often each word occurs in each language."""
        self.languages = sorted(counts)
        columns = []
        for language in self.languages:
            words = Counter()
            for word, n in counts[language].items():
                for stretch in stretches(word):
                    words[stretch] += n
            ordered = sorted(words, key=len)
            p = np.full((len(self.codes) + 1, 1), 1 / len(self.codes))
            p[-1] = 0
            blocks = [(some := ordered[k : k + 4096], self.cuts(some)) for k in range(0, len(ordered), 4096)]
            for _ in range(ROUNDS):
                expected, scaled = np.zeros(len(p)), p * self.scale
                for some, cuts in blocks:
                    before = self.forward(cuts, scaled)[:, :, 0]
                    sizes, rows = np.array([len(s) for s in some]), np.arange(len(some))
                    after = np.zeros_like(before)
                    after[sizes, rows] = np.array([words[s] for s in some]) / before[sizes, rows]
                    for end, size in reversed(list(zip(*self.used(cuts), strict=True))):
                        piece = cuts[end, size]
                        share = scaled[piece, 0] * after[end + 1]
                        expected += np.bincount(piece, before[end - size] * share, len(p))
                        after[end - size] += share
                expected[-1] = 0
                p = ((expected + 0.05) / (expected.sum() + 0.05 * len(self.codes)))[:, None]
                p[-1] = 0
            columns.append(p)
        self.p = np.concatenate(columns, axis=1) if columns else self.p


class LanguageScorer:
    """Applies a model to texts, with the scores of words met before at hand."""

    def __init__(self, model: PieceModel):
        self.model, self.room = model, KEPT_VALUES // max(1, len(model.languages))
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.logs = np.zeros((0, len(self.model.languages)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its probability among all languages; ``und`` with 0 for texts without a letter."""
        words = [t.lower().split() if t and any(map(str.isalpha, t)) else [] for t in texts]
        new = {w for some in words for w in some if w not in self.known}
        if len(self.known) + len(new) > self.room:
            self.clear()
            new = {w for some in words for w in some}
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        self.logs = np.concatenate((self.logs, self.model.score(list(new))))
        languages, scores = [], []
        for some in words:
            if not some or not self.model.languages:
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = self.logs[np.fromiter(map(self.known.__getitem__, some), np.int64, len(some))].sum(axis=0)
            best = int(np.argmax(total))
            languages.append(self.model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return languages, scores


def train(labelled: DataFrame, tokenizer_file: str) -> PieceModel:
    """Fits a model on a sample of documents (doc_id, text, lang) of each language, picked by a hash of doc_id."""
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(drawn)).filter(F.col("n") <= SAMPLE_DOCUMENTS)
    words = select_ids(labelled, sample.select("doc_id")).select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).filter("word <> ''")
    counts: dict[str, Counter] = {}
    for lang, word, n in words.groupBy("lang", "word").count().toPandas().itertuples(index=False):
        counts.setdefault(lang, Counter())[word] = n
    model = PieceModel(vocabulary(tokenizer_file))
    model.fit(counts)
    return model


def identify(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Adds nothing but the prediction to each doc_id: (doc_id, lang_pred, score)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        scorer = LanguageScorer(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 2000):
                some = batch.slice(start, 2000)
                languages, scores = scorer.predict(some.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([some.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = train(documents.filter(~held_out()), tokenizer_path())
    return identify(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
