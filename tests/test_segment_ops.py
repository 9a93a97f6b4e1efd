"""Generic row operators."""

from pyspark.sql import functions as F

from intakeflow.operators.segments import filter_segments, route_rows, strip_chars, union_ragged, widen_segment


def test_strip_chars_takes_characters_not_a_pattern(spark):
    df = spark.createDataFrame([("CLM*A!^1*2~",)], "segment string")
    assert strip_chars(df, "segment", "!^").collect()[0].segment == "CLM*A1*2~"


def test_filter_segments_literal_prefixes(spark):
    df = spark.createDataFrame([("HI*ABK:X",), ("HI*ABF:Y",), ("hi*ABK:Z",), ("DTP*472*RD8*1-2",)], "segment string")
    kept = sorted(r.segment for r in filter_segments(df, ["HI*ABK:", "DTP*472*RD8"]).collect())
    assert kept == ["DTP*472*RD8*1-2", "HI*ABK:X"]


def test_widen_segment_pads_and_nulls_empties(spark):
    df = spark.createDataFrame([(["CLM", "A", "", "3"],)], "el array<string>")
    row = widen_segment(df, "clm", 5).collect()[0]
    assert (row.clm01, row.clm02, row.clm03, row.clm04, row.clm05) == ("A", None, "3", None, None)


def test_route_rows_gives_each_row_one_route(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "n int")
    routed = route_rows(df, [("with", F.col("n") > 0), ("zero", F.col("n") == 0)], "other")
    assert sorted((r.n if r.n is not None else -1, r.route) for r in routed.collect()) == [
        (-1, "other"), (0, "zero"), (1, "with"),
    ]


def test_union_ragged_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "k int, a string")
    b = spark.createDataFrame([(2, 5)], "k int, b int")
    rows = sorted(union_ragged(a, b).collect(), key=lambda r: r.k)
    assert (rows[0].a, rows[0].b, rows[1].a, rows[1].b) == ("x", None, None, 5)
