"""Quality classifier: how surprising a text is to a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over sequences of five bytes. Its counts
are Spark tables that grow with the trusted text and are joined by sequence, never held whole by
a task. Documents are packed into blocks of bounded size; a block asks once for each of its
distinct sequences, and gets back how surprising they are. Every task knows the answers for a bounded
number of the most frequent sequences, so that blocks need to ask for the others only. A document whose perplexity lies above
what held-out trusted documents of its language reach is rejected.

Insults are too few among a text's bytes to raise its perplexity. So beginnings of words that are far
commoner in documents labelled toxic than in other labelled ones speak against a text, and one with more
of them than held-out trusted documents have is rejected too. Beginnings catch compounds and inflected forms
that no labelled text has; words end at white space and ASCII punctuation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.selection import select_ids, stored
from intakeflow.llm.text import BYTE_VALUES, INVERSE, LOWER, MULTIPLIER, mix, powers, values

#: Bytes in a sequence; up to seven fit a long.
ORDER = 5
#: A text counts as if it had this many more bytes of average surprise, so that a few odd letters don't condemn a short text.
PRIOR_BYTES = 100
#: One in so many trusted documents sets the thresholds instead of training the model.
HELD_OUT = 5
#: Share of held-out documents of a language that the threshold lets pass, and how far above them others may lie.
KEPT_QUANTILE = 0.998
SLACK = 1.1
#: Text in a block, up to one Arrow batch more.
BLOCK_BYTES = 16 << 20
#: Up to so many of the most frequent sequences (12 bytes each) are sent to every task.
COMMON = 1_000_000
#: Sequences handled at once.
STRETCH = 1 << 22
#: A telling beginning occurs in so many toxic documents at least, and its share among them is 2 ** TELLING times that among others.
TOXIC_DOCUMENTS = 3
TELLING = 4
#: A text's toxicity counts as if it had this many more words, so that one telling word doesn't condemn a short text.
PRIOR_WORDS = 50
#: Lowest threshold of toxicity, for when there are too few held-out documents to show what clean texts reach.
LEAST_TOXICITY = 0.5
#: Bits in a filter of word beginnings; its size doesn't depend on how many there are.
FILTER_BITS = 1 << 26
LETTER = np.zeros(256, bool)
LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def sequences(text: np.ndarray) -> Iterator[np.ndarray]:
    """For each byte of a text, the sequence that ends there as an integer; line ends stand before the text."""
    padded = np.concatenate((np.full(ORDER - 1, 10, np.uint8), text))
    for start in range(0, len(text), STRETCH):
        part = padded[start : start + STRETCH + ORDER - 1].astype(np.int64)
        n = len(part) - ORDER + 1
        packed = part[:n]
        for k in range(1, ORDER):
            packed = packed << 8 | part[k : k + n]
        yield packed


def beginnings(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes of all beginnings of a text's words, the number of the word of each, and how many words there are.

    A whole word and a longer word's beginning of the same letters differ. A-Z count as a-z. Hashes
    are negative, so that they never equal a sequence.
    """
    hashes, words, n = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while len(text):
        end = len(text)
        if end > STRETCH:
            gaps = np.flatnonzero(~LETTER[text[:STRETCH]])
            end = int(gaps[-1]) + 1 if len(gaps) else STRETCH
        part, text = np.append(LOWER[text[:end]], np.uint8(32)), text[end:]
        inside = LETTER[part]
        before = np.concatenate(([False], inside[:-1]))
        used = np.flatnonzero(inside | before)
        first = (inside & ~before)[used]
        word = np.cumsum(first) - 1
        start = used[first][word]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(np.where(inside, BYTE_VALUES[part], BYTE_VALUES[32]) * powers(MULTIPLIER, len(part)))))
        found = mix((sums[used + 1] - sums[start]) * powers(INVERSE, len(part))[start] + (used - start).astype(np.uint64))
        hashes.append((found | np.uint64(1 << 63)).view(np.int64))
        words.append(word + n)
        n += int(first.sum())
    return np.concatenate(hashes), np.concatenate(words), n


def tally(texts: Iterable[np.ndarray], split: Callable[[np.ndarray], Iterable[np.ndarray]] = sequences) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of texts, or what else ``split`` makes of them, sorted, and how often each occurs."""
    seen, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting, size = [], 0

    def merged():
        fresh, n = np.unique(np.concatenate(waiting), return_counts=True)
        both, place = np.unique(np.concatenate((seen, fresh)), return_inverse=True)
        return both, np.bincount(place, np.concatenate((counts, n)), len(both)).astype(np.int64)

    for text in texts:
        for part in split(text):
            waiting.append(part)
            size += len(part)
            if size >= STRETCH:
                seen, counts = merged()
                waiting, size = [], 0
    return merged() if waiting else (seen, counts)


def count_sequences(documents: DataFrame) -> DataFrame:
    """How often each sequence occurs in all texts: (gram, n). Each task adds up its own first."""

    def count(batches):
        seen, n = tally(text for batch in batches for text in values(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["gram", "n"])

    return documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discount(counts: DataFrame) -> Column:
    """What is taken from a count n, by the modified Kneser-Ney estimate from how many sequences were seen once to four times."""
    once, twice, thrice, four = (max(1, x) for x in counts.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4))).first())
    y = once / (once + 2 * twice)
    first, second, more = 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice
    first, second, more = min(max(first, 0.1), 0.9), min(max(second, 0.1), 1.8), min(max(more, 0.1), 2.7)
    return F.when(F.col("n") == 1, first).when(F.col("n") == 2, second).otherwise(more)


def probabilities(wanted: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Probability of the last byte of each wanted sequence after those before it: (gram, p).

    ``wanted`` has distinct sequences (gram), ``counts`` those of the training text (gram, n).
    Shorter sequences count by how many bytes come before them. A sequence has at most 256
    continuations and 256 extensions, so no join key is hot.
    """
    if not order:
        return wanted.select("gram", F.lit(1 / 256).alias("p"))
    suffix = F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1)
    shorter = probabilities(
        wanted.select(suffix.alias("gram")).distinct(),
        stored(counts.groupBy(suffix.alias("gram")).agg(F.count("*").alias("n"))) if order > 1 else counts,
        order - 1,
    )
    context = F.shiftright("gram", 8)
    seen = counts.withColumn("taken", _discount(counts))
    contexts = seen.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum("taken").alias("spread"))
    asked = wanted.select("gram", context.alias("context"), suffix.alias("suffix"))
    found = asked.join(seen, "gram", "left").join(contexts, "context", "left").join(shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("shorter")), "suffix")
    own = (F.coalesce(F.col("n") - F.col("taken"), F.lit(0.0)) + F.col("spread") * F.col("shorter")) / F.col("total")
    return stored(found.select("gram", F.coalesce(own, "shorter").alias("p")))


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bit for each hash (gram) of a table, by its low bits; other hashes may share them."""
    place = F.col("gram").bitwiseAND(FILTER_BITS - 1) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in parts.collect():
        found[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _passes(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which hashes have their bit in a filter."""
    place = hashes & (FILTER_BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _count_beginnings(documents: DataFrame, bits: np.ndarray | None = None) -> DataFrame:
    """In how many texts each beginning of a word occurs: (gram, n); with a filter, only for those that pass it."""
    wanted = None if bits is None else documents.sparkSession.sparkContext.broadcast(bits)

    def distinct(text):
        found = beginnings(text)[0]
        yield np.unique(found if wanted is None else found[_passes(found, wanted.value)])

    def count(batches):
        seen, n = tally((text for batch in batches for text in values(batch.column(0))), distinct)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["gram", "n"])

    return documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def telling_beginnings(toxic: DataFrame, others: DataFrame) -> DataFrame:
    """Beginnings of words that tell toxic texts from others, and by how many bits: (gram, weight)."""
    n_toxic, n_others = toxic.count(), others.count()
    share = (n_toxic + 1) / (n_toxic + n_others + 2)
    found = stored(_count_beginnings(toxic).filter(F.col("n") >= TOXIC_DOCUMENTS))
    elsewhere = _count_beginnings(others, _filter(found)).withColumnRenamed("n", "others")
    weight = F.log2((F.col("n") + share) / (F.coalesce("others", F.lit(0)) + 1 - share)) - float(np.log2(share / (1 - share)))
    return stored(found.join(elsewhere, "gram", "left").select("gram", weight.cast("float").alias("weight")).filter(F.col("weight") >= TELLING))


def _most_frequent(counts: DataFrame) -> DataFrame:
    """All sequences above some count, chosen so that there are at most COMMON: (gram)."""
    size = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in counts.groupBy(size.alias("size")).agg(F.count("*").alias("grams")).orderBy(F.desc("size")).collect():
        total += row["grams"]
        if total > COMMON:
            break
        least = row["size"]
    return counts.filter(F.lit(False) if least is None else size >= least).select("gram")


def _blocks(documents: DataFrame, common: np.ndarray, telling: np.ndarray) -> DataFrame:
    """Documents packed into blocks: (block, rows, grams).

    The rows are a compressed Arrow stream, with the beginnings of words that pass the filter ``telling``.
    ``grams`` has these, and the distinct sequences that aren't common.
    """
    known = documents.sparkSession.sparkContext.broadcast((common, telling))

    def marked(batch: pa.RecordBatch) -> pa.RecordBatch:
        signs, places, sizes = [], [], []
        for text in values(batch.column("text")):
            found, words, n = beginnings(text)
            passed = _passes(found, known.value[1])
            signs.append(found[passed])
            places.append(words[passed])
            sizes.append(n)
        columns = [pa.array(signs, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64())), pa.array(sizes, pa.int64())]
        return pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "_signs", "_places", "_words"])

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        batches = [marked(batch) for batch in batches]
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))) as stream:
            for batch in batches:
                stream.write_batch(batch)
        grams, _ = tally(text for batch in batches for text in values(batch.column("text")))
        signs = np.unique(np.concatenate([batch.column("_signs").flatten().to_numpy() for batch in batches]))
        asked = np.concatenate((signs, np.setdiff1d(grams, known.value[0], assume_unique=True)))
        columns = [pa.array([uuid.uuid4().int >> 65]), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([asked], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["block", "rows", "grams"])

    def pack(batches):
        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.nbytes for b in waiting) >= BLOCK_BYTES:
                yield packed(waiting)
                waiting = []
        if waiting:
            yield packed(waiting)

    return stored(documents.mapInArrow(pack, "block long, rows binary, grams array<long>"))


def score_texts(documents: DataFrame, trusted: DataFrame, telling: DataFrame) -> DataFrame:
    """Perplexity per byte of each text under a model of the trusted texts, and its toxicity, with all other columns of the documents.

    Perplexity is null for null and empty texts. Toxicity adds up the weights of telling beginnings (gram, weight),
    the heaviest of each word, and grows with the square root of a text's length where these are equally dense.
    """
    counts = stored(count_sequences(trusted))
    common = stored(_most_frequent(counts))
    blocks = _blocks(documents, common.toArrow()["gram"].to_numpy(), _filter(telling))
    asked = blocks.select("block", F.explode("grams").alias("gram"))
    wanted = stored(asked.filter("gram >= 0").select("gram").distinct().union(common))
    known = probabilities(wanted, counts).select("gram", (-F.log2("p")).cast("float").alias("bits"))
    sent = known.join(common, "gram").toArrow()
    sent = documents.sparkSession.sparkContext.broadcast((sent["gram"].to_numpy(), sent["bits"].to_numpy()))
    mean = known.join(counts, "gram").agg(F.sum(F.col("bits") * F.col("n")) / F.sum("n")).first()[0]
    mean = 8.0 if mean is None else mean
    kept = [c for c in documents.columns if c != "text"]

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        grams, bits = (np.concatenate((answers[name].to_numpy(), also)) for name, also in zip(("gram", "bits"), sent.value, strict=True))
        order = np.argsort(grams)
        grams, bits = grams[order], bits[order]
        tables = []
        for rows in block["rows"]:
            for batch in pa.ipc.open_stream(rows.as_buffer()):
                found, toxicity = [], []
                for signs, places, n in zip(*(batch.column(name) for name in ("_signs", "_places", "_words")), strict=True):
                    signs, heaviest = signs.values.to_numpy(), np.zeros(n.as_py())
                    place = np.minimum(np.searchsorted(grams, signs), len(grams) - 1)
                    np.maximum.at(heaviest, places.values.to_numpy(), np.where(grams[place] == signs, bits[place], 0))
                    toxicity.append(float(heaviest.sum() / np.sqrt(len(heaviest) + PRIOR_WORDS)))
                for text in values(batch.column("text")):
                    total = sum(float(bits[np.searchsorted(grams, part)].sum()) for part in sequences(text))
                    found.append(2 ** ((total + PRIOR_BYTES * mean) / (len(text) + PRIOR_BYTES)) if len(text) else None)
                tables.append(pa.Table.from_batches([batch]).select(kept).append_column("perplexity", pa.array(found, pa.float64())).append_column("toxicity", pa.array(toxicity, pa.float64())))
        return pa.concat_tables(tables)

    answers = asked.join(known.union(telling), "gram").select(F.col("block").alias("asker"), "gram", "bits")
    schema = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in kept) + ", perplexity double, toxicity double"
    return blocks.select("block", "rows").groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(score, schema)


def judge(documents: DataFrame, labels: DataFrame, quantile: float = KEPT_QUANTILE) -> DataFrame:
    """Scores, thresholds and verdict of each document: (doc_id, lang, row_key, perplexity, threshold, toxicity, toxicity_threshold, kept).

    Trusted are documents labelled as good and not toxic. ``row_key`` follows from id, language and text,
    and tells rows with the same id apart. Null and empty texts have no perplexity and are not kept.
    Documents whose language is null or has no held-out trusted documents are held against the
    threshold of all languages together; without any, every text is kept. Toxicity has one threshold for all languages.
    """
    good = labels.filter("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    others = labels.filter("coalesce(toxic, 0) = 0").select("doc_id").join(good.filter(held_out), "doc_id", "left_anti")
    telling = telling_beginnings(select_ids(documents, labels.filter("toxic = 1").select("doc_id")), select_ids(documents, others))
    scored = stored(score_texts(documents.select("doc_id", "lang", _row_key().alias("row_key"), "text"), select_ids(documents, good.filter(~held_out)), telling))
    known = scored.join(good.filter(held_out), "doc_id", "left_semi").filter("perplexity IS NOT NULL")
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * SLACK).alias("threshold")
    by_language = known.filter("lang IS NOT NULL").groupBy("lang").agg(limit)
    general, toxicity = known.agg(limit, F.percentile_approx("toxicity", quantile, 10_000) * SLACK).first()
    judged = scored.join(by_language, "lang", "left").withColumn("threshold", F.coalesce("threshold", F.lit(general).cast("double")))
    judged = judged.withColumn("toxicity_threshold", F.lit(None if toxicity is None else max(toxicity, LEAST_TOXICITY)).cast("double"))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)) & F.coalesce(F.col("toxicity") <= F.col("toxicity_threshold"), F.lit(True))
    return judged.select("doc_id", "lang", "row_key", "perplexity", "threshold", "toxicity", "toxicity_threshold", kept.alias("kept"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "lang", "text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Scores, thresholds and verdict for every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return judge(documents, spark.read.parquet(f"{root}/labels.parquet")).drop("row_key")


def keep_good(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents that pass, with their own columns."""
    rejected = judge(documents, spark.read.parquet(f"{root}/labels.parquet")).filter("NOT kept").select("row_key")
    rows = documents.select(F.struct("*").alias("row"), _row_key().alias("row_key"))
    return select_ids(rows, rejected, drop=True, key="row_key").select("row.*")
