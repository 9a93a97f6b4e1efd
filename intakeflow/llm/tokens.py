"""Writes documents as token ids in wavelet-matrix shards, and reads them back.

A set of shards is a Parquet folder, so it can lie in any store that Spark reaches. Each row is a
shard of about a million tokens: ``part`` and ``shard`` give its place in the order of documents,
``doc_ids`` and ``lengths`` its documents, ``matrix`` the compressed ids (see WaveletMatrix).
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterable
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from intakeflow.llm.wavelet import WaveletMatrix
from intakeflow.session import checkpoint_root

SHARD_TOKENS = 1 << 20
#: So many words are remembered, and as many that were asked for before them.
KNOWN_WORDS = 500_000
#: Bytes that a byte-level vocabulary writes as other characters than those of Latin-1; others of a letter stay.
BYTE_CHARACTERS = {byte: 289 + k for k, byte in enumerate(range(127, 161))} | {173: 323}
#: White space other than blanks and line ends, and blanks beside line ends.
OTHER_SPACING = re.compile(r"[^\S \n]| \n|\n ")
#: The same for texts in ASCII, to be looked for one by one, which is faster.
ASCII_SPACING = (" \n", "\n ", "\t", "\r", "\v", "\f", "\x1c", "\x1d", "\x1e", "\x1f")
SHARD_SCHEMA = "part int, shard int, doc_ids array<long>, lengths array<long>, n_tokens long, matrix binary"


class KnownWords(dict):
    """The ids of words as bytes, found when they are first asked for.

    A word stands for itself with a space before it, or for the line end that it begins with and what follows.
    """

    def __init__(self, tokenizer: Tokenizer, older: dict[str, bytes]):
        super().__init__()
        self.tokenizer, self.model, self.older = tokenizer, tokenizer.model, older
        self.added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        #: Ids of punctuation that ends words.
        self.tails: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        letters = word[1:] if word[:1] == "\n" else word
        if letters.isalpha():
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            if word[0] != "\n":
                return array("I", [piece.id for piece in self.model.tokenize("Ġ" + letters)]).tobytes()
            return array("I", [piece.id for start in ("Ċ", letters) for piece in self.model.tokenize(start)]).tobytes()
        if "\n" in letters:
            lines = word.split("\n")
            if "" not in lines:
                return self[lines[0]] + b"".join([self["\n" + line] for line in lines[1:]])
        body = word.rstrip(punctuation)
        if len(body) < len(word) and body[-1:].isalpha() and not any(token in word for token in self.added):
            tail = word[len(body) :]
            if tail not in self.tails:
                self.tails[tail] = self.whole(tail)
            return self[body] + self.tails[tail]
        return self.whole(word if word[:1] == "\n" else " " + word)

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.older.get(word) or self._ids(word)
        return found


class WordEncoder:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Such a tokenizer never joins characters across a single space or line end between visible characters,
    nor letters with the punctuation after them. So a text's ids are those of its words, each with the space or
    line end before it, and a word that ends in punctuation is put together from two parts. Texts with other
    spacing are encoded whole: some pieces span blanks and no-break spaces, for example.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.size = max(self.tokenizer.get_vocab(with_added_tokens=True).values()) + 1
        #: When these are too many, those not asked for since the last time are forgotten.
        self.known = KnownWords(self.tokenizer, {})

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.older = {}
            self.known = KnownWords(self.tokenizer, self.known)
        known = self.known.__getitem__
        found: list[bytes | None] = []
        whole, firsts = [], []
        for text in texts:
            parts = text.split(" ")
            if "" not in parts and not (any(c in text for c in ASCII_SPACING) if text.isascii() else OTHER_SPACING.search(text)):
                firsts.append(parts[0])
                found.append(b"".join(map(known, parts[1:])))
            else:
                whole.append(text)
                found.append(None)
        first, rest = iter(self._whole(firsts)), iter(self._whole(whole))
        return [next(rest) if ids is None else next(first) + ids for ids in found]


_encoders: dict[str, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The encoder of a definition; a Python worker keeps it, with the words it knows, for its next task."""
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def write_token_shards(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encodes every text whole and writes the ids to a new folder in ascending doc_id order.

    Each document ends in ``end_id``; null and empty texts have that id alone. Rows without a
    doc_id come first; rows of one doc_id follow each other in no set order.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def shards(batches):
        encode, part, shard = encoder(definition.value), TaskContext.get().partitionId(), 0
        levels = max(encode.size - 1, end_id).bit_length()
        end = np.array([end_id], "<u4").tobytes()
        ids, docs, size = [], [], 0

        def close():
            nonlocal ids, docs, size, shard
            tokens = np.frombuffer(b"".join(ids), "<u4")
            row = [part, shard, docs, [len(i) // 4 for i in ids], len(tokens), WaveletMatrix.build(tokens, levels).to_bytes()]
            ids, docs, size, shard = [], [], 0, shard + 1
            kinds = (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], ["part", "shard", "doc_ids", "lengths", "n_tokens", "matrix"])

        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                for doc, found in zip(some.column(0).to_pylist(), encode.encode(t or "" for t in some.column(1).to_pylist()), strict=True):
                    docs.append(doc)
                    ids.append(found + end)
                    size += len(found) // 4 + 1
                    if size >= SHARD_TOKENS:
                        yield close()
        if docs:
            yield close()

    ordered = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of shards: (part, shard, doc_id, offset, ids).

    ``offset`` counts the ids before the document in its shard; ``ids`` has its ids, the end id
    included, as little-endian 32-bit integers.
    """

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                data = WaveletMatrix.from_bytes(row["matrix"]).tokens().astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                offsets = ends - row["lengths"]
                n = len(ends)
                for k in range(0, n, 500):
                    some = slice(k, k + 500)
                    ids = [data[4 * a : 4 * b] for a, b in zip(offsets[some].tolist(), ends[some].tolist(), strict=True)]
                    size = len(ids)
                    yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * size, pa.int32()), pa.array([row["shard"]] * size, pa.int32()), pa.array(row["doc_ids"][some], pa.int64()), pa.array(offsets[some]), pa.array(ids, pa.binary())], ["part", "shard", "doc_id", "offset", "ids"])

    return spark.read.parquet(path).select("part", "shard", "doc_ids", "lengths", "matrix").mapInArrow(unpack, "part int, shard int, doc_id long, offset long, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids come before each shard: (part, shard, before)."""
    shards = spark.read.parquet(path).select("part", "shard", "n_tokens")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_before"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    return shards.withColumn("inside", inside).join(parts, "part").select("part", "shard", (F.col("part_before") + F.col("inside")).alias("before"))


def token_table(documents: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Writes documents to token shards in a new shared folder and describes each as read back from there.

    Columns: doc_id, start (ids of all documents before it), n_tokens and ids_crc32.
    """
    spark = documents.sparkSession
    path = f"{checkpoint_root(spark)}/token-shards-{uuid.uuid4().hex}"
    write_token_shards(documents, path, tokenizer_file, end_id)
    found = read_token_shards(spark, path).select("part", "shard", "doc_id", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return found.join(shard_starts(spark, path), ["part", "shard"]).select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum in the token shards."""
    return token_table(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path())


def write_tokens(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The same for the given documents."""
    return token_table(documents, tokenizer_path())
