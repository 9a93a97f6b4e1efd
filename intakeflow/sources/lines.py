"""Line sources.

The jobs read files "already cut into lines": one row per text line with its
file, position and landing time (``file_name, line_no, line, file_mtime``).
``read_text_lines`` produces the same shape from raw text files on any
Hadoop-compatible file system, so every job runs on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.functions.columns import strip_one_cr

#: Up to so many file names are listed in a scan's filter.
LISTED_FILES = 10_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); replayed copies of a line collapse.

    Copies of one (file_name, line_no) always carry the same text and time, so
    any copy may be kept.
    """
    return lines.groupBy("file_name", "line_no").agg(
        F.any_value("line").alias("line"), F.any_value("file_mtime").alias("file_mtime")
    )


def read_feed_records(lines: DataFrame) -> DataFrame:
    """Delimited feed records exactly as a line reader delivers them.

    One row per distinct (file_name, line_no); one trailing CR removed, nothing
    else changed: no trimming, header or quote handling; empty lines stay ''.
    """
    return distinct_lines(lines).select(
        "file_name", "line_no", strip_one_cr("line").alias("record"), "file_mtime"
    )


def read_text_lines(spark: SparkSession, paths: str | list[str], line_sep: str = "\n", keep_sep: bool = False) -> DataFrame:
    """Read raw text files into ``file_name, line_no, line, file_mtime``.

    Files are cut at ``line_sep``, which may be whatever ends a record: a file without line breaks is then still
    read by many tasks. With ``keep_sep`` each line ends in its separator, unless the file's last one has none.

    Text scans carry no row index, so ``line_no`` is rebuilt from the split
    each line came from: lines are counted per (file, split start), those
    counts are summed over the earlier splits of the file, and each line adds
    its offset inside its split. Only the per-split counts (one row per split)
    are shuffled to compute the offsets, and then sent to every task, so that the
    lines themselves stay where they were read.
    """
    raw = spark.read.option("lineSep", line_sep).text(paths)
    d = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("file_mtime"),
        F.monotonically_increasing_id().alias("_mono"),
        F.col("value").alias("line"),
        F.col("_metadata.file_size").alias("_size"),
    )
    size = F.octet_length("line") + len(line_sep.encode())
    splits = d.groupBy("file_name", "_split").agg(F.min("_mono").alias("_first"), F.count("*").alias("_n"), F.sum(size).alias("_bytes"))
    whole = Window.partitionBy("file_name")
    earlier = whole.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_name", "_split", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("_lines"), F.sum("_bytes").over(whole).alias("_bytes"),
    )
    line_no = F.col("_before") + F.col("_mono") - F.col("_first") + 1
    # With a separator after its last line too, a file is as long as its lines and their separators.
    open_end = (line_no == F.col("_lines")) & (F.col("_bytes") > F.col("_size"))
    line = F.when(open_end, F.col("line")).otherwise(F.concat("line", F.lit(line_sep))) if keep_sep else F.col("line")
    return d.join(F.broadcast(splits), ["file_name", "_split"]).select("file_name", line_no.alias("line_no"), line.alias("line"), "file_mtime")


def lines_of_files(lines: DataFrame, files: DataFrame, column: str = "file_name") -> DataFrame:
    """The lines of the files that ``column`` of ``files`` names.

    The names are few (one for each run, say), so they go into the scan's own filter, which passes over the row groups
    of other files; more than ``LISTED_FILES`` are joined instead.
    """
    names = files.select(column).filter(F.col(column).isNotNull()).distinct()
    some = [r[0] for r in names.limit(LISTED_FILES + 1).collect()]
    if len(some) > LISTED_FILES:
        return lines.join(names.withColumnRenamed(column, "file_name"), "file_name", "left_semi")
    return lines.filter(F.col("file_name").isin(some))
