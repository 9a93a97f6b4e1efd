"""X12 segments, loop numbering and the 837P claim extract on small hand-made files.

All claim content below is made up for the tests.
"""

from pyspark.sql import functions as F

from conftest import lines_of, wrap
from intakeflow.operators.claims import EXTRACT_COLUMNS, flatten_claims
from intakeflow.operators.loops import assign_loops, loop_segments
from intakeflow.sources.edi import edi_segments, read_edi_segments
from intakeflow.sinks.text import delimited_lines

PLAIN = """GS*HC*CLINIC-A*PAYER-X*20240301*0900*11*X*005010X222~
ST*837*0001*005010X222~
BHT*0019*00*B100*20240301*0900*CH~
HL*1**20*1~NM1*85*2*EXAMPLE CLINIC~
HL*2*1*22*0~
CLM*C1*90***11:B:1*Y*A*Y*Y~HI*ABK:J029*ABF:R509~
LX*1~SV1*HC:99212*60*UN*1***1~DTP*472*D8*20240210~
LX*2~SV1*HC:87880*30*UN*1***2~DTP*472*RD8*20240210-20240211~
SE*14*0001~GE*1*11~"""

PLAIN_EXPECTED = [
    "CLINIC-A,PAYER-X,11,0001,005010X222,00,B100,20240301,0900,CH,1,2,2,C1,90,11:B:1,A,Y,Y,,ABK:J029,,,,1,HC:99212,60,UN,1,472,D8,20240210,,,,CH",
    "CLINIC-A,PAYER-X,11,0001,005010X222,00,B100,20240301,0900,CH,1,2,2,C1,90,11:B:1,A,Y,Y,,ABK:J029,,,,2,HC:87880,30,UN,1,472,RD8,20240210-20240211,,,,CH",
]

MIXED = """GS*HC*CLINIC-A*PAYER-X*20240302*0900*21*X*005010X222~
ST*837*0001*005010X222~BHT*0019*00*B200*20240302*0900*CH~
HL*1**22*0~
CLM*C2*200***11:B:1*Y*A*Y*Y*P~HI*ABK:I10*ABF:E119~
CAS*OA*23*5~MOA*0.8*160*MA01*MA01*N20~
LX*1~SV1*HC:99215*150*UN*1***1~DTP*472*D8*20240212~
CAS*CO*45*20**253*3~CAS*PR*2*10*1~
LX*2~SV1*HC:36415*50*UN*1***2~DTP*472*D8*20240212~
CLM*C3*70***11:B:1*Y*A*Y*Y~HI*BK:4019~CAS*OA*94*7~
LX*1~SV1*HC:99211*70*UN*1***1~DTP*472*D8*20240213~
CAS*CO*R1*1**R2*2**R3*3**R4*4**R5*5**R6*6~
SE*23*0001~GE*1*21~
GS*HC*CLINIC-B*PAYER-X*20240302*1000*22*X*005010X222~
ST*837*0001*005010X222~BHT*0019*00*B300*20240302*1000*CH~
HL*1**22*0~
CLM*C4!*25***11:B:1*Y*A*Y*Y*P**02~
LX*1~SV1*HC:81002*25*UN*1~
SE*7*0001~GE*1*22~"""


def _extract(spark, files, **kw):
    return flatten_claims(loop_segments(lines_of(spark, files), **kw))


def test_plain_claim_extract(spark):
    out = delimited_lines(_extract(spark, {"f.x12": PLAIN.split("\n")}), ",")
    assert sorted(r.line for r in out.collect()) == PLAIN_EXPECTED


def test_extract_columns(spark):
    assert _extract(spark, {"f.x12": PLAIN.split("\n")}).columns == EXTRACT_COLUMNS


LAYOUTS = {
    "lines": MIXED.split("\n"),
    "one_line": [MIXED.replace("\n", "")],
    "wrap7": wrap(MIXED, 7),
    "wrap80": wrap(MIXED, 80),
    "crlf": [ln + "\r" for ln in MIXED.split("\n")],
}


def test_mixed_claims_any_wrapping(spark):
    files = loop_segments(lines_of(spark, LAYOUTS), block_size=3)
    extract = flatten_claims(files)
    # Five copies of the same interchange, however wrapped, give five times the same rows.
    per_layout = flatten_claims(loop_segments(lines_of(spark, {"one": LAYOUTS["wrap7"]}), block_size=3))
    five = per_layout
    for _ in range(4):
        five = five.unionByName(per_layout)
    assert extract.count() == 5 * 15
    assert extract.exceptAll(five).count() == 0
    rows = per_layout.collect()
    assert len(rows) == 15
    by = {}
    for r in rows:
        by.setdefault((r.group_control_no, r.claim_id, r.line_number), []).append(r)
    assert len(by[("21", "C2", "1")]) == 6
    assert {r.remark_code for r in by[("21", "C2", "1")]} == {"MA01", "N20"}
    assert {r.adj_reason for r in by[("21", "C2", "1")]} == {"45", "253", "2"}
    assert len(by[("21", "C2", "2")]) == 2
    assert {r.adj_reason for r in by[("21", "C2", "2")]} == {None}  # claim-level CAS 94 never attaches
    c3 = by[("21", "C3", "1")]
    assert len(c3) == 6 and {r.remark_code for r in c3} == {None}  # no MOA leaks from C2
    assert sorted(r.adj_reason for r in c3) == ["R1", "R2", "R3", "R4", "R5", "R6"]
    c4 = by[("22", "C4!", "1")]
    # CLM12 holds '02'; the delay reason is CLM20, absent here.
    assert len(c4) == 1 and c4[0].delay_reason is None and c4[0].sender_code == "CLINIC-B"


def test_segments_ignore_wrapping_and_replays(spark):
    flat = MIXED.replace("\n", "")
    lines = lines_of(spark, {"a": wrap(flat, 11), "b": [flat]})
    replay = lines.filter(F.col("line_no") <= 3)  # a landing replay repeats rows unchanged
    segs = read_edi_segments(lines.unionByName(replay), block_size=4)
    a = [r.segment for r in segs.filter("file_name = 'a'").orderBy("seg_no").collect()]
    b = [r.segment for r in segs.filter("file_name = 'b'").orderBy("seg_no").collect()]
    assert a == b == [s for s in flat.split("~") if s]


def test_empty_pieces_dropped_and_bang_kept(spark):
    segs = read_edi_segments(lines_of(spark, {"f": ["~~ST*837*1~", "", "CLM*A!^*1~~"]}))
    got = [(r.seg_no, r.segment, r.tag) for r in segs.orderBy("seg_no").collect()]
    assert got == [(1, "ST*837*1", "ST"), (2, "CLM*A!^*1", "CLM")]


def test_loop_flags(spark):
    text = [
        "ST*837*9~",          # no group yet: not counted
        "GS*HC*S*R*20240101*1*5*X*V~",
        "ST*837*1~", "HL*1**22*0~", "CLM*A*1~", "HI*ABK:X~", "LX*1~", "SV1*HC:1*1~", "SE*6*1~",
        "GE*1*5~",
        "GS*FA*S*R*20240101*1*6*X*V~", "ST*999*2~", "SE*2*2~",
    ]
    rows = {r.seg_no: r for r in assign_loops(lines_of(spark, {"f": text})).collect()}
    assert rows[1].counted is False and rows[1].group_no == 0
    assert [rows[i].counted for i in range(3, 9)] == [True] * 6
    assert rows[5].in_claim and not rows[5].in_line
    assert rows[7].in_line and rows[8].in_line and rows[8].line_no == 1
    assert rows[4].in_claim is False  # an HL is not inside the previous claim
    assert rows[12].counted is False  # ST*999 in a non-HC group
    assert rows[9].scope == "SE"


def test_segments_across_blocks_keep_their_text_and_place(spark):
    text = "ISA*1~~GS*HC*a-long-name-over-many-lines~ST*837*1~SE*2*1~open-end"
    files = {"long": wrap(text, 3), "none": ["no ", "end", " at", " all"], "blank": ["", "~", ""]}
    lines = lines_of(spark, files)
    for block_size in (1, 2, 5, 1000):
        segs = edi_segments(lines.unionByName(lines), keep_position=True, block_size=block_size)
        got = sorted((r.file_name, r.seg_no, r.seg_id, r.segment) for r in segs.collect())
        want = [(name, i) for name, rows in files.items() for i in enumerate("".join(rows).split("~")) if i[1]]
        assert [(f, p, s) for f, _, p, s in got] == sorted((f, p, s) for f, (p, s) in want)
        assert [n for f, n, _, _ in got if f == "long"] == [1, 2, 3, 4, 5]
