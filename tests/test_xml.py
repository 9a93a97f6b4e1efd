"""XML record spans, well-formedness and keys.

The records are made up for the tests.
"""

import re

import pandas as pd

from conftest import lines_of
from intakeflow.plans import feeds

F2 = """<?xml version="1.0"?>
<recs>
<rec n="1"><id>007</id><region>east</region></rec>
<rec n="2">
  <meta><id>007</id></meta><id>8</id><region>east</region>
</rec>
<rec n="3"><id>7</id><region>east</region></rec>
<rec n="4"><id> 7</id><region>east</region></rec>
<rec n="5"><id>A&amp;B</id></rec>
<rec n="6"><id><![CDATA[A&B]]></id><region/></rec>
</recs>"""


def _brute_spans(pdf, tags):
    pdf = pdf.drop_duplicates(["file_name", "line_no"]).sort_values(["file_name", "line_no"])
    out = set()
    for fn, g in pdf.groupby("file_name"):
        tag = tags[fn.split("/")[2]]
        text = "\n".join(g.line)
        start = re.compile("<" + tag + r"(?=[\s>/])")
        pos, n = 0, 0
        while (m := start.search(text, pos)) is not None:
            n += 1
            end = text.find("</" + tag + ">", m.start())
            if end < 0:
                out.add((fn, n, text[m.start():]))
                break
            out.add((fn, n, text[m.start(): end + len(tag) + 3]))
            pos = end + len(tag) + 3
    return out


def test_spans_match_brute_force_on_odd_rows(spark, data_dir):
    root = data_dir.rstrip("/") + "/odd"
    expected = _brute_spans(pd.read_parquet(f"{root}/xml_lines.parquet"), {"enroll": "member", "auth": "authorization"})
    got = {(r.file_name, r.rec_no, r.record) for r in feeds.read_xml_records(spark, root).collect()}
    assert got == expected
