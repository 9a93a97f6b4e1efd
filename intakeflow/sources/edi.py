"""X12 segment source.

An X12 file is a stream of segments terminated by ``~``. Landed files wrap that
stream into lines in every possible way (one segment per line, CRLF, fixed
width with segments cut mid-way, or one long line), so the line breaks carry no
meaning: the text of a file is its lines in ``line_no`` order joined with
nothing, after deleting CR and LF, then split on ``~`` with empty pieces
dropped.

The text of a file is never assembled in one place. The lines of a block are
joined and split on the terminator where they are. Only what a block holds before its
first and after its last terminator is exchanged, to complete the segments that run
across blocks; a running count of terminators over the blocks gives each segment its place. One huge file
spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.functions.columns import all_elements, segment_tag, split_literal
from intakeflow.operators.scan import Running, block_of, count_of, deal, running_aggregates
from intakeflow.sources.lines import read_text_lines

TERMINATOR = "~"

#: Lines of a file whose text is joined and split in one piece.
BLOCK_LINES = 1024


def _blocks(lines: DataFrame, block_size: int) -> DataFrame:
    """The text of each block of lines, cut at its terminators: file_name, _sblk, parts."""
    d = lines.select("file_name", "line_no", "line").filter("file_name IS NOT NULL AND line_no IS NOT NULL")
    d = deal(d.withColumn("_sblk", block_of("line_no", block_size)), "file_name", "_sblk")
    d = d.groupBy("file_name", "_sblk").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("ls"))
    # Replayed copies of a line collapse.
    once = F.filter("ls", lambda x, i: (i == 0) | (F.get("ls", i - 1)["line_no"] != x["line_no"]))
    text = F.translate(F.array_join(once["line"], ""), "\r\n", "")
    return d.select("file_name", "_sblk", split_literal(text, TERMINATOR).alias("parts"))


def _edges(blocks: DataFrame) -> DataFrame:
    """What each block needs of the others of its file.

    Columns: file_name, _sblk, t_before (terminators before the block), opening (the whole text of the segment that its first
    terminator ends) and rest (that of the unterminated end of the file, at its last block).
    """
    before = Window.partitionBy("file_name").orderBy("_sblk").rowsBetween(Window.unboundedPreceding, -1)
    d = blocks.select("file_name", "_sblk", (F.size("parts") - 1).cast("long").alias("n_t"), F.get("parts", 0).alias("head"), F.element_at("parts", -1).alias("tail"))
    ends = F.col("n_t") > 0
    d = d.select("*", F.coalesce(F.sum("n_t").over(before), F.lit(0)).alias("t_before"), F.coalesce(F.count_if(ends).over(before), F.lit(0)).alias("run"))
    # A run is a segment that crosses the end of a block: the tail of one block, blocks without a terminator, the head of another.
    head = F.struct(F.col("run").alias("run"), ends.alias("ends"), F.col("head").alias("text"))
    tail = F.struct((F.col("run") + 1).alias("run"), F.lit(False).alias("ends"), F.col("tail").alias("text"))
    pieces = d.select("file_name", "_sblk", "t_before", F.explode(F.when(ends, F.array(head, tail)).otherwise(F.array(head))).alias("p"))
    runs = pieces.groupBy("file_name", "p.run").agg(
        F.max("_sblk").alias("last"),
        F.max("p.ends").alias("ends"),
        F.array_join(F.sort_array(F.collect_list(F.struct("_sblk", "p.text")))["text"], "").alias("text"),
        F.collect_list(F.struct("_sblk", "t_before")).alias("of"),
    )
    # The text goes to the last block of its run only.
    runs = runs.select("file_name", "last", "ends", "text", F.explode("of").alias("b")).select(
        "file_name", "b.*", "ends", F.when(F.col("b._sblk") == F.col("last"), F.col("text")).alias("text")
    )
    return runs.groupBy("file_name", "_sblk").agg(
        F.max("t_before").alias("t_before"),
        F.max(F.when(F.col("ends"), F.col("text"))).alias("opening"),
        F.max(F.when(~F.col("ends"), F.col("text"))).alias("rest"),
    )


def edi_segments(
    lines: DataFrame,
    extra: list[Running] | None = None,
    with_elements: bool = False,
    keep_position: bool = False,
    block_size: int = BLOCK_LINES,
) -> DataFrame:
    """Segments of every file: ``file_name, seg_no, segment, tag``.

    ``seg_no`` numbers the non-empty segments 1.. per file. ``extra`` running
    aggregates (for example loop numbers) are computed in the same pass over
    segments; they may refer to ``tag``, ``segment``, ``el`` (with
    ``with_elements``) and ``seg_id``, an increasing position used only for
    ordering. ``keep_position`` keeps ``seg_id`` and its block column.
    """
    blocks = _blocks(lines, block_size)
    n_t = F.size("parts") - 1
    whole = F.when(n_t > 0, F.concat(F.array("opening"), F.slice("parts", 2, n_t - 1), F.array("rest"))).otherwise(F.array("rest"))
    segs = blocks.join(_edges(blocks), ["file_name", "_sblk"]).select("file_name", "_sblk", "t_before", F.posexplode(whole).alias("i", "segment"))
    segs = segs.filter("segment <> ''").select("file_name", "_sblk", (F.col("t_before") + F.col("i")).alias("seg_id"), "segment")
    segs = segs.withColumn("tag", segment_tag("segment"))
    if with_elements:
        segs = segs.withColumn("el", all_elements("segment"))
    aggs = [count_of("seg_no", F.lit(True)), *(extra or [])]
    out = running_aggregates(segs, ["file_name"], "seg_id", aggs, block="_sblk")
    if not keep_position:
        out = out.drop("seg_id", "_sblk")
    return out


def read_x12_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw X12 files as a line table with one segment a line, however the files are wrapped.

    Files are cut at the segment terminator, so that one without any line break is read by many tasks.
    """
    return read_text_lines(spark, paths, TERMINATOR, keep_sep=True)


def read_edi_segments(lines: DataFrame, block_size: int = BLOCK_LINES) -> DataFrame:
    """Ordered segments of X12 files, independent of how the text was wrapped."""
    return edi_segments(lines, block_size=block_size).select("file_name", "seg_no", "segment", "tag")
