"""Whole deliveries: completeness of claim files, roster history, key drift, claim parties."""

import datetime as dt
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import LINE_SCHEMA, lines_of
from intakeflow.plans import analytics, feeds


def at(day):
    return dt.datetime(2026, 3, day, 8)


def claim_file(number):
    """One made-up interchange with one claim of one service line."""
    return (f"ISA*00~GS*HC*S*R*20260301*0800*{number}~ST*837*1~BHT*0019*00*B~HL*1**20*1~NM1*85*2*CLINIC*****XX*77~"
            f"HL*2*1*22*0~NM1*IL*1*DOE*ANN****MI*M1~CLM*C{number}*10~NM1*QC*1*INNER*NAME~LX*1~SV1*HC:1*10*UN*1~SE*9*1~GE*1*1~IEA*1*1~")


# Made-up rosters: a changes and changes back, b leaves and returns, c joins with a repeated row, short rows don't count.
ROSTERS = {
    f"/landing/r/data/{day}.dat/{day}.dat": rows
    for day, rows in {1: ["a|1|x", "b|1|x"], 2: ["a|1|y", "b|1|x"], 3: ["a|1|x", "c|1|x", "c|1|z"], 4: ["b|1|x", "c|1|x\r", "short"]}.items()
}
VERSIONS = {
    ("a", 1, "a|1|x", at(1), at(2)), ("a", 2, "a|1|y", at(2), at(3)), ("a", 3, "a|1|x", at(3), at(4)),
    ("b", 1, "b|1|x", at(1), at(3)), ("b", 2, "b|1|x", at(4), None), ("c", 1, "c|1|x", at(3), None),
}


def test_key_drift(spark):
    root = tempfile.mkdtemp(prefix="drift-")
    lines_of(spark, ROSTERS, {name: at(day) for day, name in enumerate(ROSTERS, start=1)}).write.parquet(f"{root}/snapshot_lines.parquet")
    spark.createDataFrame([], LINE_SCHEMA).write.parquet(f"{root}/feed_lines.parquet")
    got = {r.key[0]: tuple(r)[2:5] for r in feeds.feed_key_drift(spark, root).collect()}
    assert got == {"a": (3, 2, 2), "b": (3, 1, 0), "c": (2, 1, 0)}


def test_claim_parties(spark):
    root = tempfile.mkdtemp(prefix="parties-")
    text = claim_file(1) + claim_file(2).replace("CLM*C2", "HL*3*2*23*0~NM1*QC*1*DOE*BOB~CLM*C2") + claim_file(3).replace("NM1*85*2*CLINIC*****XX*77~", "")
    lines_of(spark, {"f": [text]}).write.parquet(f"{root}/edi_lines.parquet")
    got = {r.claim_id: tuple(r)[3:] for r in analytics.claim_parties(spark, root).collect()}
    assert got == {"C1": ("CLINIC", "77", "M1", "DOE", "ANN"), "C2": ("CLINIC", "77", "M1", "DOE", "BOB"), "C3": (None, None, "M1", "DOE", "ANN")}
