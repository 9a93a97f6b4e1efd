"""Claims that are sent again, closing segments, blank slots and the related claim tables; all claims are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from conftest import interchange, landing, lines_of

from intakeflow.operators.loops import assign_loops
from intakeflow.plans import analytics, claim_tables, claims

CLAIM = "HL*1**22*0~CLM*{id}*{amount}***11:B:1~HI*ABK:J029*ABF:R509~{moa}LX*1~SV1*HC:99212*{amount}*UN*1~DTP*472*D8*20260110~CAS*CO*45*20.005**253*3~"


def claim(id: str, amount: str = "60", moa: str = "MOA*0.8*48~") -> str:
    return CLAIM.format(id=id, amount=amount, moa=moa)


def test_a_closing_segment_belongs_to_its_transaction(spark):
    found = assign_loops(lines_of(spark, {"f": [interchange(claim("A"), "") + "SE*1*9~"]})).filter("tag = 'SE'").orderBy("seg_no")
    assert [(r.counted, r.in_claim) for r in found.collect()] == [(True, False), (True, False), (False, False)]


def test_blank_remark_slots_count(spark, tmp_path):
    text = interchange(claim("A", moa="MOA*1*2*N1**~"), claim("B", moa="MOA*1*2~"), claim("C", moa="MOA*1*2*~"))
    root = landing(tmp_path, edi_lines=lines_of(spark, {"f": [text]}))
    assert sorted((r.line_no, r.remark_code or "") for r in claims.line_remarks(spark, root).collect()) == [(1, ""), (1, "N1"), (2, ""), (3, "")]


def test_outliers_are_told_exactly(spark, tmp_path):
    charges = ["0.70", "0.70", "2.10", "2.11", "0.10"]
    root = landing(tmp_path, edi_lines=lines_of(spark, {"f": [interchange(*(claim(c, c) for c in charges))]}))
    assert [(r.charge, r.median) for r in analytics.charge_outliers_by_procedure(spark, root).collect()] == [(Decimal("2.11"), 0.7)]


def totals(spark, path):
    return {(r.file_name, r.table_name): (r.n_rows, r.total_amount) for r in claim_tables.control_totals(spark, path).collect()}


def test_files_loaded_again_replace_their_rows_in_all_tables(spark, tmp_path):
    path = str(tmp_path)
    claim_tables.load_claim_files(spark, lines_of(spark, {"a": [interchange(claim("A"), claim("B"))], "b": [interchange(claim("C", "x"))], "c": ["ISA*~"]}), path)
    first = totals(spark, path)
    assert first["a", "claims"] == (2, Decimal("120.00")) and first["b", "lines"] == (1, Decimal("0.00"))
    assert first["a", "adjustments"] == (4, Decimal("46.02")) and first["a", "diagnoses"] == (4, None) and first["a", "remarks"] == (2, None)
    assert first["c", "claims"] == (0, Decimal("0.00")) and len(first) == 15
    claim_tables.load_claim_files(spark, lines_of(spark, {"a": [interchange(claim("D", "5"))]}), path)
    second = totals(spark, path)
    assert second["a", "claims"] == (1, Decimal("5.00")) and second["a", "diagnoses"] == (2, None)
    assert {k: v for k, v in second.items() if k[0] != "a"} == {k: v for k, v in first.items() if k[0] != "a"}
    assert [r.clm01 for r in claim_tables.read_claim_table(spark, path, "claims").filter("file_name = 'a'").collect()] == ["D"]


def test_a_load_that_broke_off_is_not_seen(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    claim_tables.load_claim_files(spark, lines_of(spark, {"a": [interchange(claim("A"))]}), path)
    before = totals(spark, path)
    real = claim_tables.claim_tables
    monkeypatch.setattr(claim_tables, "claim_tables", lambda lines: real(lines) | {"remarks": real(lines)["remarks"].selectExpr("file_name", "line_no + 9 AS line_no", "remark_code")})
    with pytest.raises(ValueError, match="remarks has rows without a row in lines"):
        claim_tables.load_claim_files(spark, lines_of(spark, {"a": [interchange(claim("B"), claim("C"))]}), path)
    assert totals(spark, path) == before


def test_payments_count_each_claim_as_last_sent(spark, tmp_path):
    files = {
        "a": [interchange(claim("A", "10"), claim("B", "20.005"), claim("", "1"), claim("", "1"))],
        "b": [interchange(claim("A", "30", ""), "HL*1**22*0~CLM*E*+5~", control=2)],
    }
    times = {"a": dt.datetime(2026, 1, 1), "b": dt.datetime(2026, 1, 2)}
    found = analytics.claim_line_payment_summary(spark, landing(tmp_path, edi_lines=lines_of(spark, files, times))).collect()
    assert [(r.sender, r.month, r.n_claims, r.billed_amount, r.n_payable, r.payable_amount) for r in found] == [
        ("SND", dt.date(2026, 1, 1), 5, Decimal("52.01"), 3, Decimal("144.00"))
    ]
    assert [tuple(a) for a in found[0].adjustments] == [("CO", Decimal("92.04"))]
