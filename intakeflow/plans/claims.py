"""Claim jobs over landed X12 837P files.

Each public function takes ``(spark, root)``, where ``root`` is the folder that
holds the landing tables, and returns a DataFrame. They all start from the same
plan: line table -> ordered segments -> loop numbers -> per-loop tables joined
on loop numbers (see ``operators.claims``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.functions.columns import element, split_elements, to_date_yyyymmdd, to_decimal
from intakeflow.operators import claims as C
from intakeflow.operators.completeness import file_completeness
from intakeflow.operators.loops import assign_loops as _assign_loops
from intakeflow.operators.loops import loop_segments, with_context
from intakeflow.operators.segments import any_prefix, route_rows, strip_chars, widen_segment
from intakeflow.sources.edi import read_edi_segments as _read_segments
from intakeflow.sources.tables import edi_lines, read_table

# Literal segment prefixes the claim and adjustment extracts keep.
CLAIM_PREFIXES = ["ST*837*", "BHT*0019*", "HL*", "CLM*", "HI*ABK:", "HI*BK:", "MOA*", "LX*", "SV1*"]
ADJUSTMENT_PREFIXES = ["ST*837*", "LX*", "DTP*472*D8", "DTP*472*RD8", "CAS*"]


def _loops(spark: SparkSession, root: str) -> DataFrame:
    """Loop-numbered segments (one running pass)."""
    return loop_segments(edi_lines(spark, root))


def _ctx(spark: SparkSession, root: str) -> DataFrame:
    """Loop-numbered segments with the elements of every loop around them."""
    return with_context(_loops(spark, root))


def _files(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed X12 file with its landing time and distinct line count."""
    return (
        edi_lines(spark, root)
        .groupBy("file_name")
        .agg(F.count_distinct("line_no").alias("n_lines"), F.any_value("file_mtime").alias("file_mtime"))
    )


# ---------------------------------------------------------------- segments


def read_edi_segments(spark: SparkSession, root: str) -> DataFrame:
    """Ordered segments of every X12 file, however its text was wrapped into lines."""
    return _read_segments(edi_lines(spark, root))


def scrub_claim_text(spark: SparkSession, root: str) -> DataFrame:
    """Segments with every '!' deleted; segments left empty are dropped."""
    segs = _read_segments(edi_lines(spark, root)).select("file_name", "seg_no", "segment")
    return strip_chars(segs, "segment", "!").filter(F.col("segment") != "")


def split_segment_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every segment split into positional elements (trailing separators removed, interior empties kept)."""
    segs = _read_segments(edi_lines(spark, root))
    el = split_elements("segment")
    return segs.select("file_name", "seg_no", "tag", el.alias("el")).withColumn("n_el", F.size("el"))


def filter_claim_segments(spark: SparkSession, root: str) -> DataFrame:
    """One row per segment and extract set whose literal prefix list matches it."""
    segs = _read_segments(edi_lines(spark, root))
    sets = F.array(
        F.when(any_prefix("segment", CLAIM_PREFIXES), F.lit("claim")),
        F.when(any_prefix("segment", ADJUSTMENT_PREFIXES), F.lit("adjustment")),
    )
    return (
        segs.select("file_name", "seg_no", "segment", F.explode(sets).alias("set"))
        .filter(F.col("set").isNotNull())
    )


def segment_tag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per segment tag: segments, files holding it and the largest element count (tag included)."""
    segs = _read_segments(edi_lines(spark, root))
    return segs.groupBy("tag").agg(
        F.count("*").alias("n_segments"),
        F.count_distinct("file_name").alias("n_files"),
        F.max(F.size(split_elements("segment"))).cast("int").alias("max_elements"),
    )


# ---------------------------------------------------------------- loops


def assign_loops(spark: SparkSession, root: str) -> DataFrame:
    """Group, transaction, level, claim and line numbers of every segment, with its scope and claim/line flags.
    """
    return _assign_loops(edi_lines(spark, root))


def group_headers(spark: SparkSession, root: str) -> DataFrame:
    """One header row (GS01..GS08) per health-claim functional group."""
    return C.group_headers(_loops(spark, root))


def carry_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every counted segment with its transaction's ST02 and BHT03, its claim's CLM01 and line's LX01."""
    loops = _loops(spark, root)
    # A transaction's first segments come before its BHT, so nothing can carry its value to them.
    txn = C.transactions(loops).select("file_name", "txn_no", element("bht_el", 3).alias("bht03"))
    return with_context(loops, None).filter("counted").join(txn, ["file_name", "txn_no"], "left").select(
        "file_name",
        "seg_no",
        element("st_el", 2).alias("st02"),
        "bht03",
        F.when(F.col("in_claim"), element("clm_el", 1)).alias("clm01"),
        F.when(F.col("in_line"), element("lx_el", 1)).alias("lx01"),
    )


def _span_text(segs: DataFrame, by: list[str]) -> DataFrame:
    return segs.groupBy(*by).agg(
        F.count("*").alias("n_segments"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("seg_no", "segment"))), lambda x: F.concat(x["segment"], F.lit("~"))),
            "",
        ).alias("text"),
    )


def assemble_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The text of every ST-to-SE span, each segment followed by '~'."""
    loops = _loops(spark, root)
    spans = _span_text(loops.filter("in_txn_span"), ["file_name", "txn_no"])
    st = loops.filter(C.tag_is("ST")).select(
        "file_name", "txn_no", element("el", 1).alias("st01"), element("el", 2).alias("st02")
    )
    return st.join(spans, ["file_name", "txn_no"], "left").select(
        "file_name", "txn_no", "st01", "st02", "n_segments", "text"
    )


def non_claim_transactions_with_text(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that are not counted professional claims, with their text for quarantine."""
    loops = _loops(spark, root)
    spans = _span_text(loops.filter("in_txn_short_span"), ["file_name", "txn_no"])
    gs = C.groups(loops).select("file_name", "group_no", element("gs_el", 1).alias("gs01"))
    st = loops.filter(C.tag_is("ST") & ~F.col("counted")).select(
        "file_name", "txn_no", "group_no", element("el", 1).alias("st01"), element("el", 2).alias("st02")
    )
    return (
        st.join(gs, ["file_name", "group_no"], "left")
        .join(spans, ["file_name", "txn_no"], "left")
        .select("file_name", "txn_no", "gs01", "st01", "st02", "n_segments", "text")
    )


def non_claim_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that are not professional claims (non-HC group, no group, or not 837)."""
    return non_claim_transactions_with_text(spark, root).drop("text")


def validate_edi_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Trailer checks for every transaction, group and interchange envelope."""
    loops = _loops(spark, root).withColumn("el", split_elements("segment"))
    level = (
        F.when(F.col("tag").isin("ST", "SE"), F.lit("transaction"))
        .when(F.col("tag").isin("GS", "GE"), F.lit("group"))
        .otherwise(F.lit("interchange"))
    )
    ordinal = (
        F.when(F.col("tag").isin("ST", "SE"), F.col("txn_no"))
        .when(F.col("tag").isin("GS", "GE"), F.col("group_no"))
        .otherwise(F.col("isa_no"))
    )
    # Inner count at a segment: segments so far for transactions, STs for groups, GSs for interchanges.
    inner = (
        F.when(F.col("tag").isin("ST", "SE"), F.col("seg_no"))
        .when(F.col("tag").isin("GS", "GE"), F.col("txn_no"))
        .otherwise(F.col("group_no"))
    )
    openers = loops.filter(F.col("tag").isin("ST", "GS", "ISA")).select(
        "file_name",
        level.alias("level"),
        ordinal.alias("ordinal"),
        F.when(C.tag_is("ST"), F.get("el", 2)).when(C.tag_is("GS"), F.get("el", 6)).otherwise(F.get("el", 13)).alias(
            "control_no"
        ),
        inner.alias("_open_inner"),
    )
    trailers = (
        loops.filter(F.col("tag").isin("SE", "GE", "IEA"))
        .select("file_name", level.alias("level"), ordinal.alias("ordinal"), "seg_no", "el", inner.alias("_inner"))
        .groupBy("file_name", "level", "ordinal")
        .agg(F.min_by(F.struct("el", "_inner"), "seg_no").alias("_t"))
    )
    j = openers.join(trailers, ["file_name", "level", "ordinal"], "left")
    expected = F.when(F.col("level") == "transaction", F.col("_t._inner") - F.col("_open_inner") + 1).otherwise(
        F.col("_t._inner") - F.col("_open_inner")
    )
    declared = F.get(F.col("_t.el"), 1).try_cast("bigint")
    control = F.get(F.col("_t.el"), 2)
    problem = (
        F.when(F.col("_t").isNull(), F.lit("missing_trailer"))
        .when(declared.isNull() | (declared != expected), F.lit("count_mismatch"))
        .when(~control.eqNullSafe(F.col("control_no")), F.lit("control_mismatch"))
    )
    return j.select(
        "file_name",
        "level",
        "ordinal",
        F.when(F.col("control_no") != "", F.col("control_no")).alias("control_no"),
        problem.isNull().alias("ok"),
        problem.alias("problem"),
    )


def file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed X12 file: lines, segments, interchanges, groups, transactions, counted claims and lines."""
    loops = _loops(spark, root)
    counts = loops.groupBy("file_name").agg(
        F.count("*").alias("n_segments"),
        F.count_if(C.tag_is("ISA")).alias("n_interchanges"),
        F.count_if(C.tag_is("GS")).alias("n_groups"),
        F.count_if(C.tag_is("ST")).alias("n_transactions"),
        F.count_if(C.tag_is("CLM") & F.col("counted")).alias("n_claims"),
        F.count_if(C.tag_is("LX") & F.col("counted")).alias("n_service_lines"),
    )
    zero = F.lit(0).cast("bigint")
    return _files(spark, root).join(counts, "file_name", "left").select(
        "file_name",
        "n_lines",
        *[F.coalesce(c, zero).alias(c) for c in
          ["n_segments", "n_interchanges", "n_groups", "n_transactions", "n_claims", "n_service_lines"]],
        "file_mtime",
    )


def edi_file_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether every X12 file, landed or still arriving, is whole and may be flattened."""
    landed, arriving = (
        file_completeness(read_table(spark, root, name)).select(F.lit(name).alias("source"), "*")
        for name in ("edi_lines", "edi_arrivals")
    )
    return landed.unionByName(arriving)


def levels_without_claims(spark: SparkSession, root: str) -> DataFrame:
    """Subscriber or patient levels (HL03 22/23) that hold no claim."""
    loops = _loops(spark, root)
    per_level = (
        loops.filter(F.col("hl_no") > 0)
        .groupBy("file_name", "hl_no")
        .agg(
            C.first_where(C.tag_is("HL"), "el").alias("hl_el"),
            C.first_where(C.tag_is("HL"), "counted").alias("hl_counted"),
            F.count_if(C.tag_is("CLM")).alias("n_clm"),
        )
    )
    return per_level.filter(
        F.col("hl_counted") & (F.col("n_clm") == 0) & F.get("hl_el", 3).isin("22", "23")
    ).select("file_name", "hl_no", *[element("hl_el", i).alias(f"hl{i:02d}") for i in range(1, 5)])


def orphan_claim_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Counted CAS segments outside any service line, with their claim id when inside a claim."""
    loops = _loops(spark, root)
    cas = loops.filter(C.tag_is("CAS") & F.col("counted") & ~F.col("in_line"))
    clm = loops.filter(C.tag_is("CLM") & F.col("counted")).select("file_name", "claim_no", element("el", 1).alias("_id"))
    return cas.join(clm, ["file_name", "claim_no"], "left").select(
        "file_name", "seg_no", F.when(F.col("in_claim"), F.col("_id")).alias("claim_id"), F.col("segment").alias("cas")
    )


def repeated_control_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Group control numbers a sender uses in more than one GS segment."""
    loops = _loops(spark, root)
    gs = loops.filter(C.tag_is("GS")).select("file_name", element("el", 2).alias("sender"), element("el", 6).alias("control_no"))
    return (
        gs.groupBy("sender", "control_no")
        .agg(F.count("*").alias("n_groups"), F.count_distinct("file_name").alias("n_files"))
        .filter(F.col("n_groups") > 1)
    )


def late_interchanges(spark: SparkSession, root: str) -> DataFrame:
    """Health-claim groups whose GS04 date is more than seven days before the file landed."""
    loops = _loops(spark, root)
    gs = C.group_headers(loops).select("file_name", "group_no", to_date_yyyymmdd("gs04").alias("gs04"))
    days = F.datediff(F.to_date("file_mtime"), F.col("gs04"))
    return (
        gs.join(_files(spark, root).select("file_name", "file_mtime"), "file_name")
        .filter(F.col("gs04").isNotNull() & (days > 7))
        .select("file_name", "group_no", "gs04", "file_mtime", days.cast("int").alias("days_late"))
    )


# ---------------------------------------------------------------- claims and lines


def claim_lines(spark: SparkSession, root: str) -> DataFrame:
    """The service-line table: one row per counted service line with transaction, claim, diagnosis, adjudication
    and procedure fields.
    """
    return _claim_lines(_ctx(spark, root))


def _claim_lines(loops: DataFrame) -> DataFrame:
    return C.claim_lines(C.line_facts(loops)).select(
        "file_name", "line_no", "claim_no", "gs06", "st02", "bht03", "claim_id", "claim_amount", "hi01",
        "moa01", "moa02", "lx01", "sv101", "sv102", "sv103", "sv104",
    )


def clm_segment_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every counted CLM spread over twenty element columns, with its element count."""
    clm = _loops(spark, root).filter(F.col("counted") & C.tag_is("CLM"))
    return clm_fields_of(clm.select("file_name", "claim_no", F.col("el").alias("clm_el")))


def clm_fields_of(claims: DataFrame) -> DataFrame:
    """The CLM of each claim spread over twenty element columns, with its number of elements up to the last non-empty one."""
    filled = F.filter(F.transform("clm_el", lambda x, i: F.when(x != "", i)), lambda i: i.isNotNull())
    wide = widen_segment(claims.withColumn("n_elements", F.array_max(filled).cast("int")), "clm", 20, "clm_el")
    return wide.select("file_name", "claim_no", "n_elements", *[f"clm{i:02d}" for i in range(1, 21)])


def claim_adjudication(spark: SparkSession, root: str) -> DataFrame:
    """Every counted claim with its first MOA's nine elements (nulls when it has none)."""
    cl = C.claims(_ctx(spark, root))
    return cl.select(
        "file_name",
        "claim_no",
        element("clm_el", 1).alias("claim_id"),
        F.col("moa_el").isNotNull().alias("has_moa"),
        *[element("moa_el", i).alias(f"moa{i:02d}") for i in range(1, 10)],
    )


def line_remarks(spark: SparkSession, root: str) -> DataFrame:
    """One row per service line and distinct remark code of its claim (one null row when none)."""
    facts = C.line_facts(_ctx(spark, root))
    return facts.select("file_name", "line_no", F.explode_outer(C.remark_codes("moa_el")).alias("remark_code"))


def line_cas_segments(spark: SparkSession, root: str) -> DataFrame:
    """Line-level CAS segments numbered within their line, with the line's service date."""
    return C.line_facts(_ctx(spark, root)).select(
        "file_name", "line_no", F.posexplode_outer("cas").alias("_p", "_c"), "dtp_el"
    ).select(
        "file_name", "line_no", (F.col("_p") + 1).cast("int").alias("cas_seq"), F.col("_c.segment").alias("cas"),
        element("dtp_el", 2).alias("date_format"), element("dtp_el", 3).alias("service_date"),
    )


def line_adjustments_of(lines: DataFrame) -> DataFrame:
    """Every adjustment triple of some service lines (see ``operators.claims.lines_of``)."""
    return C.with_adjustments(lines.select("file_name", "line_no", "cas"), keep_all=False)


def line_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Every present (reason, amount, quantity) triple of every line-level CAS segment."""
    return line_adjustments_of(C.line_facts(_ctx(spark, root)))


def join_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Service lines with their adjustment triples; a line without triples keeps one row."""
    lines = C.line_facts(_ctx(spark, root)).select(
        "file_name", "line_no", element("clm_el", 1).alias("claim_id"), element("lx_el", 1).alias("lx01"),
        element("sv1_el", 1).alias("sv101"), element("sv1_el", 2).alias("sv102"), "cas",
    )
    return C.with_adjustments(lines).drop("cas_seq", "adj_quantity")


def attach_group_header(spark: SparkSession, root: str) -> DataFrame:
    """Each service line with the sender, receiver and control number of its own group."""
    facts = C.line_facts(_ctx(spark, root))
    return facts.select(
        "file_name", "line_no",
        element("gs_el", 2).alias("gs02"), element("gs_el", 3).alias("gs03"), element("gs_el", 6).alias("gs06"),
    )


def distinct_claim_lines(spark: SparkSession, root: str) -> DataFrame:
    """Service-line x remark rows without file or position, as a set."""
    facts = C.line_facts(_ctx(spark, root)).withColumn("remark_code", F.explode_outer(C.remark_codes("moa_el")))
    return C.claim_lines(facts, ["remark_code"]).select(
        "st02", "bht03", "claim_id", "claim_amount", "hi01", "moa01", "moa02", "remark_code",
        "lx01", "sv101", "sv102", "sv103", "sv104",
    ).distinct()


def split_lines_by_adjustment(spark: SparkSession, root: str) -> DataFrame:
    """Each service line routed to 'with_cas' or 'without_cas', with its CAS count."""
    facts = C.line_facts(_ctx(spark, root))
    routed = route_rows(facts, [("with_cas", F.col("n_cas") > 0)], "without_cas")
    return routed.select("file_name", "line_no", "route", F.col("n_cas").cast("int").alias("n_cas"))


def flatten_claims_837p(spark: SparkSession, root: str) -> DataFrame:
    """The 36-column claim extract: one row per service line x remark code x adjustment triple."""
    return C.flatten_claims(_ctx(spark, root))


def claim_extract_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The legacy positional extract (c01..c36) over the same rows as the claim extract."""
    return C.flatten_claims_as_written(_ctx(spark, root))


def export_claim_text(spark: SparkSession, root: str) -> DataFrame:
    """The claim extract as U+0001-separated text lines, null as empty."""
    from intakeflow.sinks.text import delimited_lines

    return delimited_lines(C.flatten_claims(_ctx(spark, root)), "\u0001")


def typed_lines(facts: DataFrame) -> DataFrame:
    """Service lines with typed values (see ``typed_claim_lines``) plus claim keys."""
    sv101 = F.split(element("sv1_el", 1), ":", -1)
    dtp_format = element("dtp_el", 2)
    dtp_value = element("dtp_el", 3)
    rng = F.split(dtp_value, "-", -1)
    single = dtp_format == "D8"
    ranged = (dtp_format == "RD8") & (F.size(rng) == 2)
    return facts.select(
        "file_name",
        "line_no",
        "claim_no",
        "gs_el",
        "clm_el",
        F.when(F.get(sv101, 1) != "", F.get(sv101, 1)).alias("procedure"),
        F.when(F.get(sv101, 2) != "", F.get(sv101, 2)).alias("modifier"),
        to_decimal(element("sv1_el", 2), 18, 2).alias("charge"),
        to_decimal(element("sv1_el", 4), 18, 3).alias("units"),
        F.when(single, to_date_yyyymmdd(dtp_value)).when(ranged, to_date_yyyymmdd(F.get(rng, 0))).alias("service_from"),
        F.when(single, to_date_yyyymmdd(dtp_value)).when(ranged, to_date_yyyymmdd(F.get(rng, 1))).alias("service_to"),
        "n_cas",
    )


def typed_claim_lines(spark: SparkSession, root: str) -> DataFrame:
    """Service lines with procedure and modifier, decimal charge and units, and service dates."""
    return typed_lines(C.line_facts(_ctx(spark, root))).select(
        "file_name", "line_no", "procedure", "modifier", "charge", "units", "service_from", "service_to"
    )


def diagnoses_of(claims: DataFrame) -> DataFrame:
    """One row per non-empty diagnosis element of the HI segments of each claim (``his``, see ``operators.claims``)."""
    his = claims.select("file_name", "claim_no", F.posexplode("his").alias("_h", "_hi"))
    codes = his.select("file_name", "claim_no", "_h", F.posexplode(F.slice("_hi.el", 2, 12)).alias("_p", "_v")).filter(F.col("_v") != "")
    return codes.select(
        "file_name",
        "claim_no",
        (F.col("_h") + 1).cast("int").alias("hi_seq"),
        (F.col("_p") + 1).cast("int").alias("position"),
        F.substring_index("_v", ":", 1).alias("qualifier"),
        F.when(F.col("_v").contains(":"), F.expr("substr(_v, instr(_v, ':') + 1)")).alias("code"),
        ((F.col("_h") == 0) & (F.col("_p") == 0)).alias("principal"),
    )


def claim_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """One row per diagnosis code of every counted claim, with qualifier, position and principal flag."""
    return diagnoses_of(C.claims(_ctx(spark, root)))
