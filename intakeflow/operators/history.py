"""History of tables that are delivered whole again and again.

A version of a key is a run of successive deliveries that hold it with the same record. Merging new
deliveries needs only the last version of each key: it stands before them like one more delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_SCHEMA = (
    "feed string, key array<string>, version_no int, record string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def merge_deliveries(history: DataFrame, deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """The history after some deliveries, which follow all those merged before.

    ``deliveries`` (feed, file_name, file_mtime) has a row for every delivered file, ``records``
    (feed, file_name, line_no, key, record) what they hold. Of records with one key in a file the
    first counts. Deliveries apply in order of file_mtime, then file_name.
    """
    in_order = Window.partitionBy("feed").orderBy("file_mtime", "file_name")
    numbered = deliveries.select(
        "feed", "file_name", F.row_number().over(in_order).alias("n"),
        F.col("file_mtime").alias("valid_from"), F.lead("file_mtime").over(in_order).alias("next"),
    )
    first = numbered.filter("n = 1").select("feed", F.col("valid_from").alias("first_time"))

    by_key = Window.partitionBy("feed", "key")
    marked = history.withColumn("last", F.col("version_no") == F.max("version_no").over(by_key))
    # An open version is held by the delivery before the new ones; a closed one ended earlier.
    before = marked.filter("last").join(first, "feed", "left").select(
        "feed", "key", "record", F.when(F.col("valid_to").isNull(), 0).otherwise(-1).alias("n"), "valid_from",
        F.coalesce("valid_to", "first_time").alias("next"), "version_no",
    )
    held = (
        records.groupBy("feed", "key", "file_name").agg(F.min_by("record", "line_no").alias("record"))
        .join(numbered, ["feed", "file_name"])
        .select("feed", "key", "record", "n", "valid_from", "next", F.lit(None).cast("int").alias("version_no"))
    )
    w = by_key.orderBy("n")
    goes_on = (F.lag("record").over(w) == F.col("record")) & (F.lag("n").over(w) == F.col("n") - 1) & (F.col("n") > 0)
    starts = F.coalesce("version_no", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    versions = (
        before.unionByName(held).withColumn("starts", starts)
        .withColumn("version_no", F.sum("starts").over(w).cast("int"))
        .groupBy("feed", "key", "version_no")
        .agg(F.min_by("record", "n").alias("record"), F.min_by("valid_from", "n").alias("valid_from"),
             F.max_by("next", "n").alias("valid_to"))
    )
    return marked.filter("NOT last").drop("last").unionByName(versions)
