"""Landed files and lines per source and landing hour, counted as lines stream in.

The three line tables are one stream. A streaming aggregation keeps which lines
of a file have landed as one bit a line, 64 lines to a row of the state store, so
replayed and late rows never count twice, whatever their arrival order. Each
micro-batch publishes the complete (source, hour) table, replacing the
previous one, so restarts from the checkpoint never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from intakeflow.streaming.common import job_folder, run_to_end, table_stream

# The landing time without its minutes and seconds; date_trunc would go through the session's time zone.
HOUR = "file_mtime - make_dt_interval(0, 0, minute(file_mtime), extract(SECOND FROM file_mtime))"
SOURCES = {"edi": "edi_lines", "feed": "feed_lines", "xml": "xml_lines"}


def landing_stream(streams: dict[str, DataFrame]) -> DataFrame:
    """The landed lines per (source, hour, file, block of 64 line numbers), one bit each, over the union of line streams."""
    parts = [
        s.select(
            F.lit(src).alias("source"), "file_name", F.expr(HOUR).alias("hour"), F.shiftright("line_no", 6).alias("block"),
            F.expr("shiftleft(1L, int(coalesce(line_no, 0) & 63))").alias("bit"),
        )
        for src, s in streams.items()
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("source", "hour", "file_name", "block").agg(F.bit_or("bit").alias("lines"))


def start_landing_volume(streams: dict[str, DataFrame], result_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the landing-volume stream; each batch replaces the table at ``result_path``."""
    def publish(landed: DataFrame, batch_id: int) -> None:
        per_file = landed.groupBy("source", "hour", "file_name").agg(F.sum(F.bit_count("lines")).alias("n"))
        per_file.groupBy("source", "hour").agg(
            F.count("*").alias("n_files"), F.sum("n").alias("n_lines")
        ).write.mode("overwrite").parquet(result_path)

    w = landing_stream(streams).writeStream.outputMode("complete").foreachBatch(publish)
    w = w.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def stream_hourly_landing_volume(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the landing-volume stream over the three line tables and return files and lines per source and hour.
    """
    base = job_folder(spark, "landing_volume")
    streams = {src: table_stream(spark, root, t, max_files_per_trigger) for src, t in SOURCES.items()}
    run_to_end(start_landing_volume(streams, f"{base}/result", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/result").select(
        "source", F.col("hour").cast("timestamp_ntz").alias("hour"), "n_files", "n_lines"
    )
