"""Raw text files read as lines keep their order across file splits."""

import os
import tempfile

from intakeflow.sources.edi import read_edi_segments
from intakeflow.sources.lines import read_text_lines


def test_line_numbers_follow_file_order_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="text-src-")
    expected = {}
    for f in range(3):
        lines = [f"f{f}-line-{i:05d}" + "x" * (i % 17) for i in range(1, 3001)]
        with open(os.path.join(folder, f"part{f}.txt"), "w") as out:
            out.write("\n".join(lines) + "\n")
        expected[f"part{f}.txt"] = lines
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")  # many splits per file
    try:
        rows = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    got = {}
    for r in rows:
        got.setdefault(os.path.basename(r.file_name), []).append((r.line_no, r.line))
    for name, lines in expected.items():
        ordered = [line for _, line in sorted(got[name])]
        assert ordered == lines
        assert sorted(n for n, _ in got[name]) == list(range(1, len(lines) + 1))


def test_segments_from_raw_wrapped_file(spark):
    folder = tempfile.mkdtemp(prefix="edi-src-")
    # Made-up interchange text, wrapped at 7 characters.
    text = "ISA*00*X~GS*HC*A*B*20240101*1*9*X*V~ST*837*1~CLM*C1*10~SE*3*1~GE*1*9~IEA*1*X~"
    with open(os.path.join(folder, "f.x12"), "w") as out:
        out.write("\n".join(text[i: i + 7] for i in range(0, len(text), 7)) + "\n")
    segs = read_edi_segments(read_text_lines(spark, folder)).orderBy("seg_no").collect()
    assert [s.segment for s in segs] == [s for s in text.split("~") if s]


def test_lines_are_not_shuffled_to_be_numbered(spark, tmp_path):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    plan = read_text_lines(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
