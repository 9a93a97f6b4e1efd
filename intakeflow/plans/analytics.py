"""Reports over the claim tables: totals, frequencies, outliers, quantiles, resubmissions.

Each public function takes ``(spark, root)`` and returns a DataFrame. Amounts
are decimal text in the files; they are read with ``to_decimal`` and values
that are not decimal numbers are skipped (and counted where a report asks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from intakeflow.functions.columns import element, to_date_yyyymmdd, to_decimal
from intakeflow.operators import claims as C
from intakeflow.operators.graph import connected_components, cut_lineage, follow_parents
from intakeflow.operators.scan import last_of, running_aggregates
from intakeflow.plans.claims import _ctx, _files, _loops, claim_diagnoses, typed_lines


def _claims_with_headers(loops: DataFrame) -> DataFrame:
    """Counted claims with their transaction and group element arrays."""
    return C.claims(loops)


def claim_totals_by_sender_day(spark: SparkSession, root: str) -> DataFrame:
    """Claimed totals per sender and transaction creation day, each claim counted once; non-numeric CLM02 values
    are skipped and counted.
    """
    cl = _claims_with_headers(_ctx(spark, root))
    amount = to_decimal(element("clm_el", 2))
    return cl.groupBy(element("gs_el", 2).alias("sender"), to_date_yyyymmdd(element("bht_el", 4)).alias("day")).agg(
        F.count("*").alias("n_claims"),
        F.sum(amount).cast("decimal(18,2)").alias("total_amount"),
        F.count_if(amount.isNull()).alias("n_bad_amount"),
    )


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return typed_lines(C.line_facts(_ctx(spark, root)))


def procedure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per procedure code: service lines, distinct claims, total charge and total units (nulls skipped)."""
    return _typed(spark, root).groupBy("procedure").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("file_name", "claim_no").alias("n_claims"),
        F.sum("charge").cast("decimal(18,2)").alias("total_charge"),
        F.sum("units").cast("decimal(18,3)").alias("total_units"),
    )


def diagnosis_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per diagnosis (qualifier, code): claims carrying it, claims where it is principal, and mentions."""
    d = claim_diagnoses(spark, root)
    return d.groupBy("qualifier", "code").agg(
        F.count_distinct("file_name", "claim_no").alias("n_claims"),
        F.count_if("principal").alias("n_principal"),
        F.count("*").alias("n_mentions"),
    )


def adjustment_totals_by_reason(spark: SparkSession, root: str) -> DataFrame:
    """Per adjustment group and reason: line-level triples, distinct lines and total amount."""
    from intakeflow.plans.claims import line_adjustments

    a = line_adjustments(spark, root)
    return a.groupBy("adj_group", "adj_reason").agg(
        F.count("*").alias("n_triples"),
        F.count_distinct("file_name", "line_no").alias("n_lines"),
        F.sum(to_decimal("adj_amount")).cast("decimal(18,2)").alias("total_amount"),
    )


def remark_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per remark code in MOA03..MOA07: claims carrying it and slots holding it."""
    cl = C.claims(_ctx(spark, root)).filter(F.col("moa_el").isNotNull())
    lo, hi = C.REMARK_SLOTS
    slots = cl.select("file_name", "claim_no", F.explode(F.slice("moa_el", lo + 1, hi - lo + 1)).alias("remark_code"))
    return (
        slots.filter(F.col("remark_code") != "")
        .groupBy("remark_code")
        .agg(F.count_distinct("file_name", "claim_no").alias("n_claims"), F.count("*").alias("n_slots"))
    )


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root).filter(F.col("procedure").isNotNull() & F.col("charge").isNotNull())


def charge_outliers_by_procedure(spark: SparkSession, root: str, factor: int = 3) -> DataFrame:
    """Lines charged more than ``factor`` times their procedure's exact median charge.

    Amounts are counted per procedure and compared in cents, so a charge of exactly ``factor`` medians is no outlier.
    """
    lines = cut_lineage(_priced(spark, root).select("file_name", "line_no", "procedure", "charge"))
    cents = (F.col("charge") * 100).cast("long")
    med = lines.groupBy("procedure").agg(F.percentile(cents, 0.5).alias("m"))
    # The median is a whole or half number of cents, which a double holds exactly.
    return (
        lines.join(med, "procedure")
        .filter((F.col("m") > 0) & (2 * cents > factor * (2 * F.col("m")).cast("long")))
        .select("file_name", "line_no", "procedure", "charge", (F.col("m") / 100).alias("median"), (cents / F.col("m")).alias("ratio"))
    )


def approx_line_charge_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per procedure: exact line count and approximate 50th/90th/99th percentile charges.

    ``percentile_approx`` returns actual charges whose rank error is at most
    n_lines / accuracy.
    """
    q = F.percentile_approx(F.col("charge").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        _priced(spark, root)
        .groupBy("procedure")
        .agg(F.count("*").alias("n_lines"), q.alias("_q"))
        .select("procedure", "n_lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_top_procedures(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most billed procedures with their line counts, from one partially aggregated pass."""
    counts = (
        _typed(spark, root).filter(F.col("procedure").isNotNull()).groupBy("procedure").agg(F.count("*").alias("n"))
    )
    return counts.orderBy(F.col("n").desc(), F.col("procedure")).limit(k).select(
        "procedure", F.col("n").cast("double").alias("approx_lines")
    )


def resent_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims sent more than once by one sender under one claim id, with first and last file and whether amounts
    agree.
    """
    loops = _ctx(spark, root)
    cl = _claims_with_headers(loops).join(_files(spark, root).select("file_name", "file_mtime"), "file_name", "left")
    order = F.struct("file_mtime", "file_name", "clm_seg_no")
    amount = F.coalesce(F.get("clm_el", 2), F.lit(""))
    return (
        cl.groupBy(element("gs_el", 2).alias("sender"), element("clm_el", 1).alias("claim_id"))
        .agg(
            F.count("*").alias("n_occurrences"),
            F.count_distinct("file_name").alias("n_files"),
            F.min_by("file_name", order).alias("first_file"),
            F.max_by("file_name", order).alias("last_file"),
            (F.min(amount) == F.max(amount)).alias("same_amount"),
        )
        .filter(F.col("n_occurrences") > 1)
    )


def claim_charge_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose CLM02 differs from the sum of their lines' SV102 (claims with unreadable amounts or no lines
    left out).
    """
    facts = C.line_facts(_ctx(spark, root))
    line_amt = to_decimal(element("sv1_el", 2))
    per_claim = facts.groupBy("file_name", "claim_no").agg(
        F.any_value("clm_el").alias("clm_el"),
        F.sum(line_amt).alias("_total"),
        F.count_if(line_amt.isNull()).alias("_bad"),
    )
    claim_amt = to_decimal(element("clm_el", 2))
    return (
        per_claim.filter((F.col("_bad") == 0) & claim_amt.isNotNull())
        .select(
            "file_name", "claim_no", element("clm_el", 1).alias("claim_id"),
            claim_amt.alias("claim_amount"), F.col("_total").cast("decimal(18,2)").alias("line_total"),
        )
        .filter(F.col("claim_amount") != F.col("line_total"))
        .withColumn("difference", (F.col("claim_amount") - F.col("line_total")).cast("decimal(18,2)"))
    )


def walked_levels(loops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The counted HL segments, and for each the chain of its parents (see ``follow_parents``)."""
    hl = loops.filter(F.col("counted") & C.tag_is("HL")).select(
        "file_name", "txn_no", "hl_no", "seg_no",
        F.coalesce(F.get("el", 1), F.lit("")).alias("hl01"),
        element("el", 2).alias("hl02"), element("el", 3).alias("hl03"),
    )
    ids = hl.groupBy("file_name", "txn_no", "hl01").agg(F.min_by("hl_no", "seg_no").alias("parent"))
    nodes = hl.join(ids.withColumnRenamed("hl01", "hl02"), ["file_name", "txn_no", "hl02"], "left").select(
        "file_name", "txn_no", F.col("hl_no").alias("id"), F.col("hl01").alias("name"), "parent",
        F.col("hl02").isNotNull().alias("has_parent_ref"),
    )
    return hl, follow_parents(nodes, ["file_name", "txn_no"])


def hl_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each counted level's chain of parents (HL02 -> HL01 in the same transaction) up to its root."""
    hl, walked = walked_levels(_loops(spark, root))
    info = hl.select("file_name", F.col("hl_no").alias("id"), "hl01", "hl03")
    return walked.join(info, ["file_name", "id"]).select(
        "file_name",
        F.col("id").alias("hl_no"),
        F.when(F.col("hl01") != "", F.col("hl01")).alias("hl01"),
        "hl03",
        F.size("path").cast("int").alias("depth"),
        F.get("path", 0).alias("root_id"),
        F.array_join("path", "/").alias("path"),
        "broken",
    )


def claim_parties(spark: SparkSession, root: str) -> DataFrame:
    """Billing provider, subscriber and patient of each claim, from its own level or the nearest one above.

    Names within claims don't count. Without a patient of its own, the subscriber is the patient.
    """
    loops = cut_lineage(_loops(spark, root).filter(F.col("tag").isin("HL", "NM1", "CLM")).select(
        "file_name", "txn_no", "hl_no", "claim_no", "seg_no", "tag", "el", "in_claim", "counted"
    ))
    level = ["file_name", "txn_no", "hl_no"]
    role = F.get("el", 1)
    names = (
        loops.filter(C.tag_is("NM1") & ~F.col("in_claim") & role.isin("85", "IL", "QC"))
        .groupBy(*level, role.alias("role"))
        .agg(F.min_by("el", "seg_no").alias("name"))
    )
    _, walked = walked_levels(loops)
    above = walked.select("file_name", "txn_no", F.col("id").alias("level"), F.posexplode("chain").alias("steps", "hl_no"))

    def nearest(code: str):
        return F.min_by("name", F.when(F.col("role") == code, F.col("steps")))

    parties = (
        above.join(names, level)
        .groupBy("file_name", "txn_no", F.col("level").alias("hl_no"))
        .agg(nearest("85").alias("billing"), nearest("IL").alias("subscriber"), nearest("QC").alias("patient"))
        .withColumn("patient", F.coalesce("patient", "subscriber"))
    )
    claims = loops.filter(C.tag_is("CLM") & F.col("counted"))
    return claims.join(parties, level, "left").select(
        "file_name", "claim_no", element("el", 1).alias("claim_id"),
        element("billing", 3).alias("billing_name"), element("billing", 9).alias("billing_id"),
        element("subscriber", 9).alias("subscriber_id"),
        element("patient", 3).alias("patient_last"), element("patient", 4).alias("patient_first"),
    )


def claim_occurrences(loops: DataFrame) -> DataFrame:
    """Counted claims with sender, claim id, amount text, subscriber id and first service date."""
    tag = F.col("tag")
    told = loops.filter(tag.isin("GS", "CLM") | ((tag == "NM1") & (F.get("el", 1) == "IL")) | C.is_service_date())
    told = running_aggregates(
        told,
        ["file_name"],
        "seg_id",
        [
            last_of("sender", F.when(tag == "GS", F.struct(element("el", 2).alias("id")))),
            last_of("_sub", F.when(tag == "NM1", F.struct("txn_no", element("el", 9).alias("id")))),
        ],
        block="_sblk",
    )
    claim = F.struct(
        F.col("sender.id").alias("sender"), element("el", 1).alias("claim_id"), element("el", 2).alias("amount"),
        F.when(F.col("_sub.txn_no") == F.col("txn_no"), F.col("_sub.id")).alias("subscriber"),
    )
    return (
        told.filter(F.col("counted") & F.col("in_claim") & tag.isin("CLM", "DTP"))
        .groupBy("file_name", "claim_no")
        .agg(C.first_where(tag == "CLM", claim).alias("c"), C.first_where(tag == "DTP", element("el", 3)).alias("service_date"))
        .select("file_name", "claim_no", "c.*", "service_date")
    )


def claim_resubmission_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of claims linked by (sender, claim id) or (sender, subscriber, amount, date)."""
    occ = claim_occurrences(_loops(spark, root))
    node = F.struct("file_name", "claim_no").alias("node")
    by_id = F.when(F.col("sender").isNotNull() & F.col("claim_id").isNotNull(),
                   F.to_json(F.array(F.lit("id"), "sender", "claim_id")))
    by_match = F.when(
        F.col("sender").isNotNull() & F.col("subscriber").isNotNull() & F.col("amount").isNotNull()
        & F.col("service_date").isNotNull(),
        F.to_json(F.array(F.lit("match"), "sender", "subscriber", "amount", "service_date")),
    )
    edges = occ.select(node, F.explode(F.array(by_id, by_match, F.to_json(F.array(F.lit("self"), "file_name", F.col("claim_no").cast("string"))))).alias("key")).filter(
        F.col("key").isNotNull()
    )
    comp = connected_components(edges, "node", "key", "component")
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    sized = comp.join(sizes, "component")
    return sized.select(
        F.col("node.file_name").alias("file_name"),
        F.col("node.claim_no").alias("claim_no"),
        F.col("component.file_name").alias("cluster_file"),
        F.col("component.claim_no").alias("cluster_claim_no"),
        "cluster_size",
    )


def claim_line_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence's service lines, numbered from 1, with the version that orders occurrences of a claim.

    Each occurrence also has a line 0 without values: a claim sent again without any lines replaces the earlier ones too.
    """
    units = C.claim_units(_ctx(spark, root)).join(_files(spark, root).select("file_name", "file_mtime"), "file_name", "left")
    w = Window.partitionBy("file_name", "claim_no").orderBy("seg_no")
    return units.select(
        element("gs_el", 2).alias("sender"),
        element("clm_el", 1).alias("claim_id"),
        (F.row_number().over(w) - 1).cast("int").alias("line_seq"),
        element("lx_el", 1).alias("lx01"),
        element("sv1_el", 1).alias("procedure"),
        element("sv1_el", 2).alias("charge"),
        element("sv1_el", 4).alias("units"),
        "file_name",
        "file_mtime",
        F.col("clm_seg_no").alias("claim_seg_no"),
    )


CLAIM_KEYS = ["sender", "claim_id"]
CLAIM_VERSION = ["file_mtime", "file_name", "claim_seg_no"]


def current_claim_lines(table: DataFrame) -> DataFrame:
    """The service lines of a claim-line table, without its line 0 of each claim."""
    return table.filter("line_seq > 0").select("sender", "claim_id", "line_seq", "lx01", "procedure", "charge", "units", "file_name")


def claim_line_payment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Billed and payable amounts and line adjustments per sender and month of creation, each claim as last sent.

    The claims and the adjustments of their lines come from one aggregation. Of claims that a sender sent several times
    under one id, the last by landing time, file and position counts.
    """
    no_adjustment = F.array().cast("array<struct<adj_group: string, amount: decimal(18,2)>>")
    amount_pattern = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

    def amount(c) -> Column:
        return F.when(c.rlike(amount_pattern), F.round(c.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)"))

    triples = F.flatten(F.transform("cas", lambda cas: C.triples_of(cas["el"])))
    units = C.claim_units(_ctx(spark, root)).select(
        "file_name", "claim_no", "clm_seg_no",
        F.when(F.col("line_no").isNull(), F.struct(
            element("gs_el", 2).alias("sender"), element("clm_el", 1).alias("claim_id"),
            F.trunc(to_date_yyyymmdd(element("bht_el", 4)), "month").alias("month"),
            amount(element("clm_el", 2)).alias("billed"), amount(element("moa_el", 2)).alias("payable"),
        )).alias("claim"),
        F.when(F.col("line_no").isNotNull(), triples).alias("triples"),
    )
    claims = units.groupBy("file_name", "claim_no", "clm_seg_no").agg(
        F.max("claim").alias("claim"), F.flatten(F.collect_list("triples")).alias("triples")
    ).join(_files(spark, root).select("file_name", "file_mtime"), "file_name")
    # A claim without an id is never another one sent again.
    occurrence = F.when(F.col("claim.claim_id").isNull(), F.struct("file_name", "claim_no"))
    last = claims.groupBy("claim.sender", "claim.claim_id", occurrence.alias("occurrence")).agg(
        F.max_by(F.struct("claim", "triples"), F.struct("file_mtime", "file_name", "clm_seg_no")).alias("c")
    ).select("sender", "c.claim", "c.triples")
    last = cut_lineage(last)  # read for both sums
    totals = last.groupBy("sender", "claim.month").agg(
        F.count("*").alias("n_claims"), F.sum("claim.billed").alias("billed"),
        F.count("claim.payable").alias("n_payable"), F.sum("claim.payable").alias("payable"),
    )
    groups = last.select("sender", "claim.month", F.explode("triples").alias("t")).groupBy("sender", "month", "t.adj_group").agg(
        F.coalesce(F.sum(amount(F.col("t.adj_amount"))), F.lit(0)).cast("decimal(18,2)").alias("amount")
    ).groupBy(F.col("sender").alias("_sender"), F.col("month").alias("_month")).agg(
        F.sort_array(F.collect_list(F.struct("adj_group", "amount"))).alias("adjustments")
    )
    same = F.col("sender").eqNullSafe(F.col("_sender")) & F.col("month").eqNullSafe(F.col("_month"))
    zero = F.lit(0)
    return totals.join(groups, same, "left").select(
        "sender", "month", "n_claims", F.coalesce("billed", zero).cast("decimal(18,2)").alias("billed_amount"),
        "n_payable", F.coalesce("payable", zero).cast("decimal(18,2)").alias("payable_amount"),
        F.coalesce("adjustments", no_adjustment).alias("adjustments"),
    )
