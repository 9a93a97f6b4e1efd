"""Published files read back unchanged; persistent merges are order- and replay-safe."""

import os
import tempfile

from pyspark.sql import functions as F
from intakeflow.plans import claims
from intakeflow.sinks.text import write_split


def test_small_folders_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(400).select((F.col("id") % 100).alias("file"), F.col("id").alias("line_no"), F.col("id").cast("string").alias("record"))
    out = tmp_path / "out"
    write_split(rows, str(out), ["file"], ["line_no"])
    assert len({part.name.split("-")[1] for part in out.glob("file=*/part-*")}) > 4
    back = spark.read.text(str(out)).select("file", "value").collect()
    assert sorted((r.file, int(r.value)) for r in back) == sorted((k % 100, k) for k in range(400))
