"""Raw files of any layout are read in parallel, and whole folders de-duplicated; all records are made up."""

from __future__ import annotations

import os

import pytest
from intakeflow.sources.edi import read_edi_segments, read_x12_files
from intakeflow.sources.lines import read_text_lines


@pytest.fixture
def small_splits(spark):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_one_line_x12_file_is_read_by_many_tasks(spark, tmp_path, small_splits):
    text = "ISA*00~" + "".join(f"CLM*Größe{k}*{k}~" for k in range(900)) + "IEA*1"
    (tmp_path / "one.x12").write_text(text)
    (tmp_path / "wrapped.x12").write_text("\r\n".join(text[k : k + 80] for k in range(0, len(text), 80)) + "\r\n")
    assert spark.read.option("lineSep", "~").text(str(tmp_path / "one.x12")).rdd.getNumPartitions() > 4
    found = {}
    for r in read_edi_segments(read_x12_files(spark, str(tmp_path))).collect():
        found.setdefault(os.path.basename(r.file_name), {})[r.seg_no] = r.segment
    assert found["one.x12"] == found["wrapped.x12"] == dict(enumerate(text.split("~"), start=1))


@pytest.mark.parametrize("end", ["", "~", "~\n"])
def test_only_a_last_line_without_separator_has_none(spark, tmp_path, end):
    (tmp_path / "f").write_text("a~b" + end)
    found = [r.line for r in read_text_lines(spark, str(tmp_path), "~", keep_sep=True).orderBy("line_no").collect()]
    assert found == {"": ["a~", "b"], "~": ["a~", "b~"], "~\n": ["a~", "b~", "\n"]}[end]


def read_kind(folder, kind):
    place = os.path.join(folder, f"kind={kind}")
    names = sorted(n for n in os.listdir(place) if n.startswith("part"))
    return [line for name in names for line in open(os.path.join(place, name)).read().splitlines()], len(names)
