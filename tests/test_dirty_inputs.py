"""Inputs that once lost rows or stopped a job; all lines here are made up."""

from __future__ import annotations

import datetime as dt

from conftest import lines_of
from pyspark.sql import functions as F

from intakeflow.functions.columns import strip_one_cr
from intakeflow.operators.dedupe import mark_first
from intakeflow.operators.keys import key_by_feed, parse_positions
from intakeflow.operators.loops import CONTEXT_TAGS, loop_segments, with_context
from intakeflow.operators.merge import replace_groups
from intakeflow.plans.analytics import claim_occurrences
from intakeflow.streaming.landing_volume import HOUR


def test_one_carriage_return_is_removed(spark):
    rows = spark.createDataFrame([("abc\r\r",), ("abc\r",), ("abc",)], "line string").select(strip_one_cr("line").alias("x"))
    assert [r.x for r in rows.collect()] == ["abc\r", "abc", "abc"]


def test_records_of_an_unknown_feed_stay(spark):
    rows = spark.createDataFrame([("/landing/elig/data/a/a", "1|2|3"), ("/landing/new/data/a/a", "1|2|3")], "file_name string, record string")
    assert {r.feed: r.key for r in key_by_feed(rows).collect()} == {"elig": ["1", "2"], "new": None}


def test_positions_too_long_for_an_integer_are_null(spark):
    found = spark.createDataFrame([("0, 3",), ("99999999999",), ("x",)], "p string").select(parse_positions("p").alias("p")).collect()
    assert [r.p for r in found] == [[0, 3], None, None]


def test_a_hot_key_is_marked_once(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("key"), "id")
    assert mark_first(rows, ["key"], ["id"]).filter("NOT is_duplicate").agg(F.count("*"), F.min("id")).first()[:] == (2001, 0)


def test_groups_with_a_null_key_are_replaced_like_others(spark):
    schema = "sender string, claim string, version int"
    old, new = spark.createDataFrame([(None, "a", 1), ("s", "a", 1)], schema), spark.createDataFrame([(None, "a", 2)], schema)
    found = replace_groups(old, new, ["sender", "claim"], ["version"]).collect()
    assert sorted(map(tuple, found), key=str) == [("s", "a", 1), (None, "a", 2)]


def test_landing_hour_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = lines_of(spark, {"a": ["x"]}, dt.datetime(2026, 3, 8, 2, 30, 15, 250))
        assert lines.select(F.expr(HOUR).cast("string")).first()[0] == "2026-03-08 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_claims_know_their_subscriber(spark):
    text = "ISA*00~GS*HC*SND*RCV*20260101*1200*1*X~ST*837*0001~BHT*0019*00*1~HL*1**22*0~NM1*IL*1*DOE*JO****MI*M77~CLM*C1*100***11:B:1~LX*1~SV1*HC:99213*100*UN*1~DTP*472*D8*20260101~SE*9*0001~GE*1*1~IEA*1*1~"
    loops = loop_segments(lines_of(spark, {"/landing/edi/inbound/SND/20260101/a.x12": [text]}))
    assert [r.subscriber for r in claim_occurrences(with_context(loops, (*CONTEXT_TAGS, "NM1"))).collect()] == ["M77"]
