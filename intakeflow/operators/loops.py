"""X12 loop numbering: which group, transaction, level, claim and line each segment belongs to.

Loops are recovered with running counts and "latest tag seen" carries over the
segment order of each file (see ``operators.scan``), never by re-tokenising the
text. Numbers run over the whole file and never reset, so ``(file_name,
line_no)`` identifies a service line and ``(file_name, claim_no)`` a claim even
when control numbers repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.operators.scan import count_of, first_of, last_of, max_of, running_aggregates
from intakeflow.sources.edi import BLOCK_LINES, edi_segments

# Tags that open or close loops.
SCOPE_TAGS = ["GS", "ST", "HL", "CLM", "LX", "SE"]
CLAIM_BOUNDARY_TAGS = ["GS", "ST", "SE", "HL", "CLM"]
LINE_BOUNDARY_TAGS = ["GS", "ST", "SE", "HL", "CLM", "LX"]


def _loop_aggregates():
    tag = F.col("tag")
    first_element = F.coalesce(F.get(F.col("el"), 1), F.lit(""))
    pos = F.col("seg_id")
    return [
        count_of("group_no", tag == "GS"),
        count_of("txn_no", tag == "ST"),
        count_of("hl_no", tag == "HL"),
        count_of("claim_no", tag == "CLM"),
        count_of("line_no", tag == "LX"),
        last_of("scope", F.when(tag.isin(SCOPE_TAGS), tag)),
        last_of("_claim_ctx", F.when(tag.isin(CLAIM_BOUNDARY_TAGS), tag)),
        last_of("_line_ctx", F.when(tag.isin(LINE_BOUNDARY_TAGS), tag)),
        last_of("_txn_before", F.when(tag.isin("ST", "SE"), tag), exclusive=True),
        last_of("_gs01", F.when(tag == "GS", first_element)),
        last_of("_st01", F.when(tag == "ST", first_element)),
        last_of("_st_pos", F.when(tag == "ST", pos)),
        first_of("_first_gs_pos", F.when(tag == "GS", pos)),
        count_of("isa_no", tag == "ISA"),
        last_of("_span_before", F.when(tag.isin("ST", "SE", "GE", "GS", "IEA"), tag), exclusive=True),
        last_of("_short_span_before", F.when(tag.isin("ST", "SE", "GS"), tag), exclusive=True),
    ]


def loop_segments(lines: DataFrame, block_size: int = BLOCK_LINES) -> DataFrame:
    """Segments with elements and loop numbers.

    Columns: file_name, seg_no, segment, tag, el, group_no, txn_no, hl_no,
    claim_no, line_no, scope, in_claim, in_line, counted.

    * in_claim: a CLM is at or before the segment with no GS, ST, SE or HL since.
    * in_line: in_claim, and an LX is at or before it with no CLM since.
    * counted: its group's GS01 is 'HC', its transaction's ST01 is '837', a GS
      comes before that ST, and no SE closed the transaction before. The SE that closes it counts.
    * isa_no: running count of ISA segments.
    * in_txn_span: inside the ST-to-SE span of transaction txn_no (the SE
      included); without an SE the span ends before the next ST, GE, GS or IEA.
    * in_txn_short_span: the same, but an open span ends only at the next ST or GS.
    """
    segs = edi_segments(lines, extra=_loop_aggregates(), with_elements=True, keep_position=True, block_size=block_size)
    in_claim = F.coalesce(F.col("_claim_ctx") == "CLM", F.lit(False))
    in_line = in_claim & F.coalesce(F.col("_line_ctx") == "LX", F.lit(False))
    counted = F.coalesce(
        (F.col("_gs01") == "HC")
        & (F.col("_st01") == "837")
        & ((F.col("tag") == "ST") | (F.col("_txn_before") == "ST"))
        & (F.col("_first_gs_pos") < F.col("_st_pos")),
        F.lit(False),
    )
    return segs.select(
        "file_name",
        "seg_no",
        "segment",
        "tag",
        "el",
        "group_no",
        "txn_no",
        "hl_no",
        "claim_no",
        "line_no",
        "scope",
        in_claim.alias("in_claim"),
        in_line.alias("in_line"),
        counted.alias("counted"),
        "isa_no",
        ((F.col("tag") == "ST") | (
            (F.coalesce(F.col("_span_before"), F.lit("")) == "ST") & ~F.col("tag").isin("GE", "GS", "IEA")
        )).alias("in_txn_span"),
        ((F.col("tag") == "ST") | (
            (F.coalesce(F.col("_short_span_before"), F.lit("")) == "ST") & ~F.col("tag").isin("GS")
        )).alias("in_txn_short_span"),
        "seg_id",
        "_sblk",
    )


# Segment types that claim and service-line tables read or inherit from.
CONTEXT_TAGS = ["GS", "ST", "BHT", "HL", "CLM", "HI", "MOA", "LX", "SV1", "DTP", "CAS"]


def _first_in_loop(loop_no: str, cond) -> "F.Column":
    """Max over struct(loop number, -position, el): the first such segment of the latest loop."""
    return F.when(cond, F.struct(F.col(loop_no).alias("n"), (-F.col("seg_id")).alias("p"), F.col("el").alias("el")))


def with_context(loops: DataFrame, tags: tuple[str, ...] | None = tuple(CONTEXT_TAGS)) -> DataFrame:
    """Add the element arrays of every enclosing loop to each segment.

    A second blocked running pass over the loop-numbered segments (same
    partitioning, no new shuffle of the rows) carries forward:
    gs_el, st_el (latest GS / ST), bht_el (first BHT*0019 of the transaction),
    hl_el (the segment's level), clm_el (its claim's CLM), hi_el and moa_el
    (the claim's first principal HI and first MOA before its first line) and lx_el (its line's LX).
    A carried value is kept only when it belongs to the segment's own loop.
    Only segments of the given types are kept (None: all), by default those that the claim and line tables read.
    """
    loops = loops.filter(F.col("tag").isin(*tags)) if tags else loops
    # Columns that no claim table reads would keep the rows and their summary from sharing the passes below.
    loops = loops.drop("scope", "isa_no", "in_txn_span", "in_txn_short_span")
    tag = F.col("tag")
    own_claim = F.col("in_claim") & ~F.col("in_line")
    first = F.get(F.col("el"), 1)
    bht = (tag == "BHT") & (first == "0019") & (F.col("txn_no") > 0)
    hi = (tag == "HI") & own_claim & (first.startswith("ABK:") | first.startswith("BK:"))
    moa = (tag == "MOA") & own_claim
    aggs = [
        last_of("gs_el", F.when(tag == "GS", F.col("el"))),
        last_of("st_el", F.when(tag == "ST", F.col("el"))),
        max_of("_bht", _first_in_loop("txn_no", bht)),
        last_of("_hl", F.when(tag == "HL", F.struct(F.col("hl_no").alias("n"), F.col("el").alias("el")))),
        last_of("_clm", F.when(tag == "CLM", F.struct(F.col("claim_no").alias("n"), F.col("seg_no").alias("s"),
                                                       F.col("el").alias("el")))),
        max_of("_hi", _first_in_loop("claim_no", hi)),
        max_of("_moa", _first_in_loop("claim_no", moa)),
        last_of("_lx", F.when(tag == "LX", F.struct(F.col("line_no").alias("n"), F.col("el").alias("el")))),
    ]
    ctx = running_aggregates(loops, ["file_name"], "seg_id", aggs, block="_sblk")

    def mine(c, loop_no):
        return F.when(F.col(f"{c}.n") == F.col(loop_no), F.col(f"{c}.el"))

    return ctx.select(
        *[c for c in loops.columns],
        "gs_el",
        F.when(F.col("txn_no") > 0, F.col("st_el")).alias("st_el"),
        mine("_bht", "txn_no").alias("bht_el"),
        mine("_hl", "hl_no").alias("hl_el"),
        mine("_clm", "claim_no").alias("clm_el"),
        F.when(F.col("_clm.n") == F.col("claim_no"), F.col("_clm.s")).alias("clm_seg_no"),
        mine("_hi", "claim_no").alias("hi_el"),
        mine("_moa", "claim_no").alias("moa_el"),
        mine("_lx", "line_no").alias("lx_el"),
    )


def assign_loops(lines: DataFrame, block_size: int = BLOCK_LINES) -> DataFrame:
    """Loop numbers of every segment (without the segment text)."""
    return loop_segments(lines, block_size).select(
        "file_name",
        "seg_no",
        "tag",
        "group_no",
        "txn_no",
        "hl_no",
        "claim_no",
        "line_no",
        "scope",
        "in_claim",
        "in_line",
        "counted",
    )
