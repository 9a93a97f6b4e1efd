"""837P claim tables built from loop-numbered segments.

Each level of the claim hierarchy becomes its own table, keyed by the loop
numbers of ``operators.loops`` (unique per file, unlike control numbers):

* groups        (file_name, group_no)  the GS segment
* transactions  (file_name, txn_no)    ST and the first BHT*0019
* claims        (file_name, claim_no)  CLM, first principal HI, first MOA
* service lines (file_name, line_no)   LX, first SV1, first DTP*472, CAS count
* adjustments   (file_name, line_no, cas_seq, triple_no)

Claims and service lines come from one aggregation (``claim_units``): their
parents' values were carried onto their first segment (``operators.loops.with_context``),
and their repeated segments are sorted arrays, so no table has to be joined. A value can
never leak from another claim, transaction, group or file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.functions.columns import element
from intakeflow.operators.loops import with_context
from intakeflow.operators.scan import deal

MAX_CAS_TRIPLES = 6
REMARK_SLOTS = (3, 7)  # MOA03..MOA07 hold remark codes


def first_where(cond: Column, value: str | Column) -> Column:
    """Value of the first row (by seg_no) meeting ``cond`` within the group."""
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(F.when(cond, v), F.when(cond, F.col("seg_no")))


def tag_is(t: str) -> Column:
    return F.col("tag") == t


def is_service_date() -> Column:
    return tag_is("DTP") & (F.get(F.col("el"), 1) == "472")


def groups(loops: DataFrame) -> DataFrame:
    """Every GS segment: file_name, group_no, gs_el."""
    return loops.filter(tag_is("GS")).select("file_name", "group_no", F.col("el").alias("gs_el"))


def group_headers(loops: DataFrame) -> DataFrame:
    """One row per health-claim functional group (GS01 'HC') with GS01..GS08."""
    return loops.filter(tag_is("GS") & (F.get(F.col("el"), 1) == "HC")).select(
        "file_name", "group_no", *[element("el", i).alias(f"gs{i:02d}") for i in range(1, 9)]
    )


def transactions(loops: DataFrame) -> DataFrame:
    """One row per transaction: its ST elements and its first BHT with BHT01 '0019'."""
    bht = tag_is("BHT") & (F.get(F.col("el"), 1) == "0019")
    return (
        loops.filter((F.col("txn_no") > 0) & F.col("tag").isin("ST", "BHT"))
        .groupBy("file_name", "txn_no")
        .agg(
            first_where(tag_is("ST"), "el").alias("st_el"),
            first_where(tag_is("ST"), "group_no").alias("st_group_no"),
            first_where(bht, "el").alias("bht_el"),
        )
        .filter(F.col("st_el").isNotNull())
    )


CONTEXT = ["txn_no", "group_no", "hl_no", "gs_el", "st_el", "bht_el", "hl_el", "clm_el", "clm_seg_no"]


def claim_units(loops: DataFrame) -> DataFrame:
    """Each counted claim's own part and each of its service lines, with all that the claim tables need of them.

    One aggregation over the segments of counted claims, first within each block of segments, so that only one row a unit
    is shuffled. The claim's own part runs from its CLM to its first LX and
    has a null line_no. The first segment of a unit gives the loops around it and their elements, which
    ``operators.loops.with_context`` carried there.

    Columns: file_name, claim_no, line_no, seg_no (of the CLM or LX), txn_no, group_no, hl_no, gs_el, st_el, bht_el,
    hl_el, clm_el, clm_seg_no, hi_el and moa_el (the claim's first principal HI and first MOA), lx_el, his (all HI of the
    claim's own part), sv1_el and dtp_el (the line's first SV1 and DTP*472) and cas (all CAS). ``his`` and ``cas`` are arrays of
    (seg_no, segment, el) in order.
    """
    ctx = loops if "gs_el" in loops.columns else with_context(loops)
    own = ctx.filter(F.col("counted") & F.col("in_claim"))
    line_no = F.when(F.col("in_line"), F.col("line_no"))
    head = F.struct("seg_no", *CONTEXT, "lx_el")
    own_el = F.struct("seg_no", "el")

    def all_of(tag: str) -> Column:
        return F.collect_list(F.when(tag_is(tag), F.struct("seg_no", "segment", "el")))

    parts = own.groupBy("file_name", "_sblk", "claim_no", line_no.alias("line_no")).agg(
        first_where(tag_is("CLM") | tag_is("LX"), head).alias("_h"),
        F.max_by(F.struct("seg_no", "hi_el", "moa_el"), "seg_no").alias("_t"),
        all_of("HI").alias("his"),
        first_where(tag_is("SV1"), own_el).alias("_sv1"),
        first_where(is_service_date(), own_el).alias("_dtp"),
        all_of("CAS").alias("cas"),
    )

    def first_of(part: str) -> Column:
        return F.min_by(part, f"{part}.seg_no").alias(part)

    units = deal(parts, "file_name", "claim_no").groupBy("file_name", "claim_no", "line_no").agg(
        first_of("_h"),
        F.max_by("_t", "_t.seg_no").alias("_t"),
        F.array_sort(F.flatten(F.collect_list("his"))).alias("his"),
        first_of("_sv1"),
        first_of("_dtp"),
        F.array_sort(F.flatten(F.collect_list("cas"))).alias("cas"),
    )
    return units.select(
        "file_name", "claim_no", "line_no", "_h.*", "_t.hi_el", "_t.moa_el", "his",
        F.col("_sv1.el").alias("sv1_el"), F.col("_dtp.el").alias("dtp_el"), "cas",
    )


def claims(loops: DataFrame) -> DataFrame:
    """One row per counted claim with its CLM, first principal HI, first MOA and enclosing loops."""
    return claims_of(claim_units(loops))


def claims_of(units: DataFrame) -> DataFrame:
    """The claims among the rows of ``claim_units``."""
    return units.filter(F.col("line_no").isNull()).drop("line_no", "lx_el", "sv1_el", "dtp_el", "cas")


def line_facts(loops: DataFrame) -> DataFrame:
    """Service lines with the elements of every enclosing loop and of their own segments."""
    return lines_of(claim_units(loops))


def lines_of(units: DataFrame) -> DataFrame:
    """The service lines among the rows of ``claim_units``, with n_cas, their number of CAS segments."""
    lines = units.filter(F.col("line_no").isNotNull()).drop("his")
    return lines.withColumn("n_cas", F.size("cas").cast("int"))


def claim_lines(facts: DataFrame, more: list[str] | None = None) -> DataFrame:
    """The service-line table: one row per line with transaction, claim and procedure fields, and ``more`` columns."""
    return facts.select(
        "file_name",
        "line_no",
        "claim_no",
        element("gs_el", 6).alias("gs06"),
        element("st_el", 2).alias("st02"),
        element("bht_el", 3).alias("bht03"),
        element("clm_el", 1).alias("claim_id"),
        element("clm_el", 2).alias("claim_amount"),
        element("hi_el", 1).alias("hi01"),
        element("moa_el", 1).alias("moa01"),
        element("moa_el", 2).alias("moa02"),
        element("lx_el", 1).alias("lx01"),
        *[element("sv1_el", i).alias(f"sv1{i:02d}") for i in range(1, 5)],
        *(more or []),
    )


def remark_codes(moa_el: str | Column) -> Column:
    """Distinct values of the MOA03..MOA07 slots present; a blank slot gives null.

    Empty when there is no MOA or no slot past MOA02.
    """
    m = F.col(moa_el) if isinstance(moa_el, str) else moa_el
    lo, hi = REMARK_SLOTS
    slots = F.slice(F.coalesce(m, F.array().cast("array<string>")), lo + 1, hi - lo + 1)
    return F.array_distinct(F.transform(slots, lambda x: F.when(x != "", x)))


def triples_of(cas_el: Column, max_triples: int = MAX_CAS_TRIPLES) -> Column:
    """The (reason, amount, quantity) triples that exist in a CAS segment, with its group code.

    Triple t (1..max_triples) is elements 3t-1, 3t, 3t+1; it exists when any of the three is non-empty.
    """
    triples = F.array(
        *[
            F.struct(
                F.lit(t).alias("triple_no"),
                element(cas_el, 1).alias("adj_group"),
                element(cas_el, 3 * t - 1).alias("adj_reason"),
                element(cas_el, 3 * t).alias("adj_amount"),
                element(cas_el, 3 * t + 1).alias("adj_quantity"),
            )
            for t in range(1, max_triples + 1)
        ]
    )
    return F.filter(triples, lambda x: x["adj_reason"].isNotNull() | x["adj_amount"].isNotNull() | x["adj_quantity"].isNotNull())


ADJUSTMENT = ["cas_seq", "triple_no", "adj_group", "adj_reason", "adj_amount", "adj_quantity"]


def with_adjustments(lines: DataFrame, max_triples: int = MAX_CAS_TRIPLES, keep_all: bool = True) -> DataFrame:
    """One row per line and adjustment triple, in place of the column ``cas``; with ``keep_all``, one for a line without any."""
    triples = F.flatten(
        F.transform(
            "cas",
            lambda cas, i: F.transform(triples_of(cas["el"], max_triples), lambda x: F.struct((i + 1).cast("int").alias("cas_seq"), *[x[c].alias(c) for c in ADJUSTMENT[1:]])),
        )
    )
    others = [c for c in lines.columns if c != "cas"]
    return lines.select(*others, (F.explode_outer if keep_all else F.explode)(triples).alias("_a")).select(*others, "_a.*")


EXTRACT_COLUMNS = [
    "sender_code", "receiver_code", "group_control_no", "txn_control_no", "implementation_ref",
    "purpose_code", "batch_ref", "created_date", "created_time", "txn_type", "const_1", "const_2",
    "const_3", "claim_id", "claim_amount", "service_location", "assignment_code", "benefits_assigned",
    "release_of_info", "delay_reason", "principal_diagnosis", "reimbursement_rate", "payable_amount",
    "remark_code", "line_number", "procedure_code", "line_amount", "unit_code", "unit_count",
    "date_qualifier", "date_format", "service_date", "adj_group", "adj_reason", "adj_amount", "const_4",
]


def flatten_claims(loops: DataFrame, max_triples: int = MAX_CAS_TRIPLES, with_file: bool = False) -> DataFrame:
    """The 36-column extract: one row per service line x remark code x adjustment triple.

    Remarks are the claim's distinct MOA03..MOA07 values (none gives one null
    row); adjustments are every triple of every CAS inside the line, repeats
    kept (none gives one null row). Claim-level CAS never attaches to a line.
    ``with_file`` puts the file's name first.
    """
    lines = line_facts(loops).select(
        "file_name",
        "cas",
        element("gs_el", 2).alias("sender_code"),
        element("gs_el", 3).alias("receiver_code"),
        element("gs_el", 6).alias("group_control_no"),
        element("st_el", 2).alias("txn_control_no"),
        element("st_el", 3).alias("implementation_ref"),
        element("bht_el", 2).alias("purpose_code"),
        element("bht_el", 3).alias("batch_ref"),
        element("bht_el", 4).alias("created_date"),
        element("bht_el", 5).alias("created_time"),
        element("bht_el", 6).alias("txn_type"),
        F.lit("1").alias("const_1"),
        F.lit("2").alias("const_2"),
        F.lit("2").alias("const_3"),
        element("clm_el", 1).alias("claim_id"),
        element("clm_el", 2).alias("claim_amount"),
        element("clm_el", 5).alias("service_location"),
        element("clm_el", 7).alias("assignment_code"),
        element("clm_el", 8).alias("benefits_assigned"),
        element("clm_el", 9).alias("release_of_info"),
        element("clm_el", 20).alias("delay_reason"),
        element("hi_el", 1).alias("principal_diagnosis"),
        element("moa_el", 1).alias("reimbursement_rate"),
        element("moa_el", 2).alias("payable_amount"),
        F.explode_outer(remark_codes("moa_el")).alias("remark_code"),
        element("lx_el", 1).alias("line_number"),
        element("sv1_el", 1).alias("procedure_code"),
        element("sv1_el", 2).alias("line_amount"),
        element("sv1_el", 3).alias("unit_code"),
        element("sv1_el", 4).alias("unit_count"),
        element("dtp_el", 1).alias("date_qualifier"),
        element("dtp_el", 2).alias("date_format"),
        element("dtp_el", 3).alias("service_date"),
    )
    return with_adjustments(lines, max_triples).select(
        *(["file_name"] if with_file else []),
        *[F.lit("CH").alias(c) if c == "const_4" else F.col(c) for c in EXTRACT_COLUMNS]
    )


# Positions the legacy positional extract picks from its padded rows:
# a 9-field group header, a 69-field claim line (ST, BHT, HL, CLM x20, HI x12,
# MOA x2 + remark, LX, SV1 x12) and a 15-field adjustment (ST, LX, DTP, CAS);
# strings are its four literals.
AS_WRITTEN_POSITIONS = [
    2, 3, 6, 11, 12, 15, 16, 17, 18, 19, "1", "2", "2", 21, 22, 25, 27, 28, 29, 40,
    42, 55, 56, 57, 59, 61, 62, 63, 64, 75, 76, 77, 79, 80, 81, "CH",
]


def _padded(el: str, tag: str, width: int) -> list[Column]:
    """The tag followed by elements 1..width, null when absent (no trimming of '')."""
    return [F.lit(tag)] + [F.get(F.col(el), i) for i in range(1, width + 1)]


def flatten_claims_as_written(loops: DataFrame) -> DataFrame:
    """The legacy positional extract: c01..c36 picked from padded 93-field rows.

    Rows are the same service line x remark x adjustment rows as
    ``flatten_claims``; each is laid out as the legacy 93-field padded row
    and the 36 legacy positions are picked from it, literals included.
    """
    rows = with_adjustments(line_facts(loops).select("*", F.explode_outer(remark_codes("moa_el")).alias("remark_code")))
    has_cas = F.col("adj_group").isNotNull() | F.col("adj_reason").isNotNull()
    header = _padded("gs_el", "GS", 8)
    claim_line = (
        _padded("st_el", "ST", 3)
        + _padded("bht_el", "BHT", 6)
        + _padded("hl_el", "HL", 4)
        + _padded("clm_el", "CLM", 20)
        + _padded("hi_el", "HI", 12)
        + [F.lit("MOA"), F.get(F.col("moa_el"), 1), F.get(F.col("moa_el"), 2), F.col("remark_code")]
        + _padded("lx_el", "LX", 1)
        + _padded("sv1_el", "SV1", 12)
    )
    adjustment = (
        _padded("st_el", "ST", 3)
        + _padded("lx_el", "LX", 1)
        + _padded("dtp_el", "DTP", 3)
        + [F.when(has_cas, F.lit("CAS")), F.col("adj_group"), F.col("adj_reason"), F.col("adj_amount"),
           F.col("adj_quantity")]
    )
    row = F.array(*header, *claim_line, *adjustment)
    picked = rows.select(row.alias("_row"))
    out = []
    for i, p in enumerate(AS_WRITTEN_POSITIONS, start=1):
        out.append((F.lit(p) if isinstance(p, str) else F.get(F.col("_row"), p)).alias(f"c{i:02d}"))
    return picked.select(*out)
