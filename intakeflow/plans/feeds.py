"""De-duplication jobs over landed delimited and XML feed files.

Each public function takes ``(spark, root)``, where ``root`` is the folder that
holds the landing tables, and returns a DataFrame.

Two scopes of de-duplication exist:

* per file (``dedupe_delimited_feed``, ``dedupe_xml_feed``, ``duplicate_gate``):
  every landed file is checked on its own, as one ingestion run would;
* per feed (``mark_duplicates`` and friends): all deliveries of a feed together,
  ordered by landing time, so a key seen in an earlier file makes later copies
  duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.functions.columns import feed_of
from intakeflow.operators.dedupe import file_order_block, gate_counts, gate_status, mark_first, rank_within_key
from intakeflow.operators.graph import cut_lineage
from intakeflow.operators.history import HISTORY_SCHEMA, merge_deliveries
from intakeflow.operators.keys import LANDING_FEEDS, join_key, key_by_feed
from intakeflow.operators.keys import key_by_positions as _key_by_positions
from intakeflow.operators.merge import latest_per_key
from intakeflow.operators.scan import count_of, running_aggregates
from intakeflow.sources.lines import read_feed_records as _read_records
from intakeflow.sources.tables import feed_lines, read_table, xml_lines
from intakeflow.sources.xml import key_by_tags as _key_by_tags
from intakeflow.sources.xml import read_xml_records as _read_xml

FEED_ORDER = ["file_mtime", "file_name", "line_no"]


def keyed_feed_records(lines: DataFrame) -> DataFrame:
    """Records of the delimited feeds with feed, n_fields and key (null when quarantined)."""
    return key_by_feed(_read_records(lines), LANDING_FEEDS)


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    return keyed_feed_records(feed_lines(spark, root))


def _good(spark: SparkSession, root: str) -> DataFrame:
    return _keyed(spark, root).filter(F.col("key").isNotNull())


# ---------------------------------------------------------------- records and keys


def read_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Delimited feed records, one per distinct line, with one trailing CR removed."""
    return _read_records(feed_lines(spark, root)).select("file_name", "line_no", "record")


def key_by_positions(spark: SparkSession, root: str) -> DataFrame:
    """The composite key of every delimited record long enough to hold it, and the joined key."""
    return _good(spark, root).select("file_name", "line_no", "key", join_key("key").alias("joined_key"))


def quarantine_short_rows(spark: SparkSession, root: str) -> DataFrame:
    """Records with too few fields to form their feed's key."""
    return _keyed(spark, root).filter(F.col("key").isNull()).select("file_name", "line_no", "record", "n_fields")


# ---------------------------------------------------------------- per-file de-duplication


def dedupe_delimited(keyed: DataFrame) -> DataFrame:
    """Mark each keyed record: the lowest line_no of a key within its file survives."""
    return mark_first(keyed.filter(F.col("key").isNotNull()), ["file_name", "key"], ["line_no"])


def dedupe_delimited_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per file, each keyed record marked survivor (lowest line of its key) or duplicate."""
    return dedupe_delimited(_keyed(spark, root)).select("file_name", "line_no", "record", "key", "is_duplicate")


def dedupe_joined_key(spark: SparkSession, root: str) -> DataFrame:
    """Per-file de-duplication on the underscore-joined key string."""
    keyed = _good(spark, root).withColumn("joined_key", join_key("key"))
    return mark_first(keyed, ["file_name", "joined_key"], ["line_no"]).select(
        "file_name", "line_no", "joined_key", "is_duplicate"
    )


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per file and repeated key: records, distinct record texts and whether they conflict."""
    return (
        _good(spark, root)
        .groupBy("file_name", "key")
        .agg(F.count("*").alias("n_records"), F.count_distinct("record").alias("n_variants"))
        .filter(F.col("n_records") >= 2)
        .withColumn("conflicting", F.col("n_variants") > 1)
    )


def sort_unique_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Survivors of each file in key order: position 1.. by (joined_key bytes, line_no).

    Survivors are range-partitioned on (file, joined_key, line_no); each range
    partition is one block of the running position count, so a big file is
    numbered by many tasks.
    """
    surv = (
        dedupe_delimited(_keyed(spark, root))
        .filter(~F.col("is_duplicate"))
        .select("file_name", "line_no", "record", join_key("key").alias("joined_key"))
    )
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = surv.repartitionByRange(parts, "file_name", "joined_key", "line_no").withColumn(
        "_blk", F.spark_partition_id().cast("long")
    )
    ranged = cut_lineage(ranged)  # read twice below: both readers must see the same ranges
    ranged = ranged.withColumn("_ord", F.struct("joined_key", "line_no"))
    out = running_aggregates(ranged, ["file_name"], "_ord", [count_of("position", F.lit(True))], block="_blk")
    return out.select("file_name", "position", "line_no", "record")


# ---------------------------------------------------------------- per-feed de-duplication


def marked_feed(keyed: DataFrame) -> DataFrame:
    """Across all deliveries of a feed: dup_rank within (feed, key), ordered by landing."""
    good = keyed.filter(F.col("key").isNotNull())
    ranked = rank_within_key(good, ["feed", "key"], FEED_ORDER, file_order_block(["file_mtime", "file_name"]))
    return ranked.withColumn("is_duplicate", F.col("dup_rank") > 1)


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Across all deliveries of a feed, each keyed record's rank within its key by landing order."""
    return marked_feed(_keyed(spark, root)).select(
        "feed", "file_name", "line_no", "key", "dup_rank", "is_duplicate"
    )


def unique_records(spark: SparkSession, root: str) -> DataFrame:
    """The earliest delivered record of every (feed, key)."""
    order = F.struct(*FEED_ORDER)
    return _good(spark, root).groupBy("feed", "key").agg(F.min_by(F.struct("file_name", "line_no", "record"), order).alias("r")).select("feed", "key", "r.*")


def duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record that repeats an earlier delivered record's key, with its rank and text."""
    return (
        marked_feed(_keyed(spark, root))
        .filter("is_duplicate")
        .select("feed", "file_name", "line_no", "key", "dup_rank", "record")
    )


def top_duplicated_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per feed, the k keys carried by the most records (ties by key, ascending bytes)."""
    counts = _good(spark, root).groupBy("feed", "key").agg(F.count("*").alias("n_records"))
    w = Window.partitionBy("feed").orderBy(F.col("n_records").desc(), F.col("key").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("feed", "rank", "key", "n_records")
    )


def merge_feed_master(spark: SparkSession, root: str) -> DataFrame:
    """Latest surviving record of each (feed, key) after applying every delivery in landing order."""
    surv = dedupe_delimited(_keyed(spark, root)).filter(~F.col("is_duplicate"))
    master = latest_per_key(surv, ["feed", "key"], ["file_mtime", "file_name"])
    return master.select("feed", "key", "record", "file_name", "line_no")


# ---------------------------------------------------------------- rosters delivered whole


def roster_records(lines: DataFrame) -> DataFrame:
    """Records of roster files with feed and key (person and group; null when quarantined)."""
    return _key_by_positions(_read_records(lines), "|", [0, 1]).withColumn("feed", feed_of("file_name"))


def roster_changes(lines: DataFrame, history: DataFrame) -> DataFrame:
    """The history of roster entries after the deliveries of ``lines``, which follow those merged before."""
    deliveries = lines.groupBy(feed_of("file_name").alias("feed"), "file_name").agg(F.any_value("file_mtime").alias("file_mtime"))
    return merge_deliveries(history, deliveries, roster_records(lines).filter(F.col("key").isNotNull()))


def roster_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each person on the rosters, with the time it became and ceased to be valid."""
    return roster_changes(read_table(spark, root, "snapshot_lines"), spark.createDataFrame([], HISTORY_SCHEMA))


def feed_key_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and key: deliveries that hold it, distinct records, changes from one delivery to the next.

    A key's record in a delivery is the first with that key, so no key has more rows than there
    are deliveries when changes are looked for.
    """
    columns = ["feed", "key", "file_mtime", "file_name", "line_no", "record"]
    records = _keyed(spark, root).select(*columns).unionByName(
        roster_records(read_table(spark, root, "snapshot_lines")).select(*columns)
    )
    held = records.filter(F.col("key").isNotNull()).groupBy("feed", "key", "file_name").agg(
        F.min_by("record", "line_no").alias("record"), F.any_value("file_mtime").alias("file_mtime")
    )
    order = F.struct("file_mtime", "file_name")
    before = F.lag("record").over(Window.partitionBy("feed", "key").orderBy("file_mtime", "file_name"))
    return held.withColumn("changed", before != F.col("record")).groupBy("feed", "key").agg(
        F.count("*").alias("n_deliveries"),
        F.count_distinct("record").alias("n_payloads"),
        F.count_if("changed").alias("n_changes"),
        F.min_by("record", order).alias("first_payload"),
        F.max_by("record", order).alias("last_payload"),
    )


# ---------------------------------------------------------------- XML feeds


def xml_records(spark: SparkSession, root: str) -> DataFrame:
    """XML record spans of every feed file with status, quarantine reason and record tag."""
    return _read_xml(xml_lines(spark, root))


def read_xml_records(spark: SparkSession, root: str) -> DataFrame:
    """XML record spans of every feed file with their status."""
    return xml_records(spark, root).select("file_name", "rec_no", "record", "status")


def quarantine_malformed_xml(spark: SparkSession, root: str) -> DataFrame:
    """XML records that are not one well-formed record element, with the reason."""
    return xml_records(spark, root).filter(F.col("status") == "malformed").select(
        "file_name", "rec_no", "record", "reason"
    )


def keyed_xml(lines: DataFrame) -> DataFrame:
    """XML record spans keyed by their feed's key elements (null key when malformed)."""
    return _key_by_tags(_read_xml(lines))


def key_by_tags(spark: SparkSession, root: str) -> DataFrame:
    """The key of every well-formed XML record from the text of its key elements."""
    return keyed_xml(xml_lines(spark, root)).filter(F.col("status") == "ok").select("file_name", "rec_no", "key")


def dedupe_xml(keyed: DataFrame) -> DataFrame:
    """Mark well-formed XML records: the first record of a key within its file survives.

    Records are read twice; pass a stored table where they have to be cut from lines first.
    """
    return mark_first(keyed.filter(F.col("status") == "ok"), ["file_name", "key"], ["rec_no"])


def dedupe_xml_feed(spark: SparkSession, root: str) -> DataFrame:
    """Per XML file, each well-formed record marked survivor or duplicate of its key."""
    return dedupe_xml(cut_lineage(keyed_xml(xml_lines(spark, root)))).select(
        "file_name", "rec_no", "record", "key", "is_duplicate"
    )


# ---------------------------------------------------------------- both formats


def file_gates(spark: SparkSession, root: str) -> DataFrame:
    """Per landed data file: keyed, unique, duplicate and quarantined record counts.

    Records are counted per key and then per file, so neither their texts nor a join is needed.
    """
    delimited = _keyed(spark, root).select("file_name", "key")
    xml = keyed_xml(xml_lines(spark, root)).select("file_name", "key")
    files = (
        feed_lines(spark, root).select("file_name", "file_mtime")
        .unionByName(xml_lines(spark, root).select("file_name", "file_mtime"))
        .groupBy("file_name")
        .agg(F.any_value("file_mtime").alias("file_mtime"))
    )
    zero = F.lit(0).cast("bigint")
    return files.join(gate_counts(delimited.unionByName(xml), ["file_name"]), "file_name", "left").select(
        "file_name",
        "file_mtime",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["n_records", "n_unique", "n_duplicates", "n_quarantined"]],
    )


def duplicate_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per landed data file: keyed, unique, duplicate and quarantined counts and the armed gate status."""
    g = file_gates(spark, root)
    return g.select(
        "file_name", "n_records", "n_unique", "n_duplicates", "n_quarantined",
        gate_status(F.col("n_duplicates"), F.lit(True)).alias("status"),
    )


def duplicate_rate_by_feed_day(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landing day: files, records, duplicates, quarantined records and duplicate rate."""
    g = file_gates(spark, root)
    return (
        g.groupBy(feed_of("file_name").alias("feed"), F.to_date("file_mtime").alias("day"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_duplicates").alias("n_duplicates"),
            F.sum("n_quarantined").alias("n_quarantined"),
        )
        .withColumn(
            "dup_rate",
            F.when(F.col("n_records") > 0, F.col("n_duplicates") / F.col("n_records")).cast("double"),
        )
    )


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys of one file that become equal once joined with '_'."""
    delimited = _good(spark, root).select("file_name", "key")
    xml = keyed_xml(xml_lines(spark, root)).filter(F.col("status") == "ok").select("file_name", "key")
    keys = delimited.unionByName(xml).withColumn("joined_key", join_key("key"))
    per_key = keys.groupBy("file_name", "joined_key", "key").agg(F.count("*").alias("n"))
    return (
        per_key.groupBy("file_name", "joined_key")
        .agg(F.count("*").alias("n_keys"), F.sum("n").alias("n_records"))
        .filter(F.col("n_keys") >= 2)
    )


def approx_distinct_keys_per_feed(spark: SparkSession, root: str, log_entries: int = 15) -> DataFrame:
    """Estimated distinct keys per feed, from one theta sketch in one pass.

    A sketch is exact up to 2 ** log_entries keys; beyond, its error is about 0.6 %.
    """
    delimited = _good(spark, root).select("feed", "key")
    xml = keyed_xml(xml_lines(spark, root)).filter(F.col("status") == "ok").select("feed", "key")
    keys = delimited.unionByName(xml).select("feed", F.xxhash64("key").alias("h"))
    sketches = keys.groupBy("feed").agg(F.theta_sketch_agg("h", log_entries).alias("sketch"))
    return sketches.select("feed", F.theta_sketch_estimate("sketch").cast("double").alias("approx_keys"))


# ---------------------------------------------------------------- one feed read from text files


def rank_feed(records: DataFrame, delimiter: str, positions: list[int]) -> DataFrame:
    """Key delimited records with one layout and rank them within their key.

    The whole input is one feed: records are ordered by (file_name, line_no)
    across its files. Adds n_fields, key (null when the record is too short),
    dup_rank (1 for the survivor) and is_duplicate; short records keep null ranks.
    """
    from intakeflow.operators.keys import key_by_positions as _key_by_positions

    keyed = _key_by_positions(records, delimiter, positions)
    good = keyed.filter(F.col("key").isNotNull())
    ranked = rank_within_key(good, ["key"], ["file_name", "line_no"], file_order_block(["file_name"]))
    ranked = ranked.withColumn("is_duplicate", F.col("dup_rank") > 1)
    short = keyed.filter(F.col("key").isNull()).select(
        "*", F.lit(None).cast("bigint").alias("dup_rank"), F.lit(None).cast("boolean").alias("is_duplicate")
    )
    return ranked.unionByName(short)


def first_xml_per_key(records: DataFrame) -> DataFrame:
    """Keyed, well-formed XML records of one feed: the first per key by (file_name, rec_no)."""
    ok = records.filter(F.col("status") == "ok")
    return mark_first(ok, ["key"], ["file_name", "rec_no"]).filter(~F.col("is_duplicate")).drop("is_duplicate")
