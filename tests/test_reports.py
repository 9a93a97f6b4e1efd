"""Reports over small made-up claims and feeds, compared with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from conftest import interchange, landing, lines_of

from intakeflow.operators import scan
from intakeflow.plans import analytics, claims, feeds


def service(*charges: str, cas: str = "") -> str:
    return "".join(f"LX*{k}~SV1*HC:9921{k}*{c}*UN*1~DTP*472*D8*20260110~{cas}" for k, c in enumerate(charges, start=1))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    subscriber = "NM1*IL*1*DOE*JO****MI*M77~"
    text = interchange(
        "HL*1**20*1~HL*2*1*22*1~" + subscriber + "HL*3*2*23*0~CLM*A*30*~" + service("10", "20"),
        "HL*1**22*0~" + subscriber + "CLM*B*9~" + service("10", cas="CAS*CO*45*1~"),
        "HL*4*9*22*0~CLM*A*30~" + service("30"),
    )
    xml = ["<members><member><memberId>1_2</memberId><planCode>3</planCode></member>", "<member><memberId>1</memberId><planCode>2_3</planCode></member>", "<member/>", "</members>"]
    return landing(
        tmp_path_factory.mktemp("landing"),
        edi_lines=lines_of(spark, {"/landing/edi/inbound/SND/a.x12": [text]}),
        feed_lines=lines_of(spark, {"/landing/elig/data/a/a": ["a_b|c|1", "a|b_c|2", "a|b_c|3", "short"], "/landing/elig/data/b/b": ["x|y"]}),
        xml_lines=lines_of(spark, {"/landing/enroll/data/m/m": xml, "/landing/novel/data/n/n": ["<x>1</x>"]}),
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_elements_keep_inner_blanks_only(spark, root):
    found = claims.split_segment_elements(spark, root).filter("tag IN ('CLM', 'HL')").orderBy("seg_no").collect()
    assert [(r.el, r.n_el) for r in found[:4]] == [(["HL", "1", "", "20", "1"], 5), (["HL", "2", "1", "22", "1"], 5), (["HL", "3", "2", "23", "0"], 5), (["CLM", "A", "30"], 3)]


def test_segments_of_both_extracts(spark, root):
    found = claims.filter_claim_segments(spark, root).groupBy("set").count()
    assert rows(found) == [("adjustment", 12), ("claim", 3 + 3 + 5 + 3 + 4 + 4)]


def test_positional_extract_has_the_rows_of_the_named_one(spark, root):
    found = claims.claim_extract_as_written(spark, root)
    assert found.columns == [f"c{k:02d}" for k in range(1, 37)]
    assert found.count() == claims.flatten_claims_837p(spark, root).count() == 4
    assert {(r.c01, r.c11, r.c36) for r in found.collect()} == {("SND", "1", "CH")}


def test_charges_by_procedure(spark, root):
    assert rows(analytics.approx_line_charge_quantiles(spark, root)) == [("99211", 3, 10.0, 30.0, 30.0), ("99212", 1, 20.0, 20.0, 20.0)]
    assert rows(analytics.approx_top_procedures(spark, root, k=1)) == [("99211", 3.0)]
    assert rows(analytics.claim_charge_mismatch(spark, root).select("claim_no", "claim_amount", "line_total", "difference")) == [(2, Decimal("9.00"), Decimal("10.00"), Decimal("-1.00"))]


def test_levels_are_followed_to_their_root(spark, root):
    found = analytics.hl_hierarchy_paths(spark, root).select("hl_no", "depth", "root_id", "path", "broken")
    assert rows(found) == [(1, 1, "1", "1", False), (2, 2, "1", "1/2", False), (3, 3, "1", "1/2/3", False), (4, 1, "1", "1", False), (5, 1, "4", "4", True)]


def test_claims_with_one_id_are_one_cluster(spark, root):
    found = analytics.claim_resubmission_clusters(spark, root).select("claim_no", "cluster_claim_no", "cluster_size")
    assert rows(found) == [(1, 1, 2), (2, 2, 1), (3, 1, 2)]


def test_duplicates_and_unknown_feeds_are_counted(spark, root):
    found = feeds.duplicate_rate_by_feed_day(spark, root).drop("day")
    assert rows(found) == [("elig", 2, 4, 1, 1, 0.25), ("enroll", 1, 2, 0, 1, 0.0), ("novel", 1, 0, 0, 1, None)]
    assert rows(feeds.quarantine_malformed_xml(spark, root).select("file_name", "reason")) == [("/landing/enroll/data/m/m", "unterminated"), ("/landing/novel/data/n/n", "no_layout")]


def test_keys_that_collide_once_joined(spark, root):
    found = feeds.key_collisions(spark, root)
    assert rows(found) == [("/landing/elig/data/a/a", "a_b_c", 2, 3), ("/landing/enroll/data/m/m", "1_2_3", 2, 2)]


def test_claim_occurrences_take_one_pass_without_joined_tables(spark, root):
    found = analytics.claim_occurrences(claims._loops(spark, root))
    assert "collect_list(CASE WHEN" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.claim_no, r.sender) for r in found.collect()} == {(1, "SND"), (2, "SND"), (3, "SND")}


def test_claim_lines_are_dealt_to_more_partitions_when_files_are_large(spark, root, monkeypatch):
    monkeypatch.setattr(scan, "PARTITION_BYTES", 100)
    assert claims.claim_lines(spark, root).rdd.getNumPartitions() > 8
