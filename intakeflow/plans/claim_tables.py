"""The claim files as five related tables that are loaded together.

``claims``, ``lines``, ``diagnoses``, ``adjustments`` and ``remarks`` hold what the jobs clm_segment_fields,
typed_claim_lines, claim_diagnoses, line_adjustments and line_remarks return. Every row has the file_name of its file.

A load writes each table's rows to a folder of its own (``<table>/load=<id>``), checks that every child row has its
parent, and last of all notes its files in ``files/load=<id>``. Readers take each file from the last load that
noted it. So a file that is loaded again replaces its rows in all five tables at once, and a load that breaks
off is never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.functions.columns import DECIMAL_PATTERN
from intakeflow.operators import claims as C
from intakeflow.operators.graph import cut_lineage
from intakeflow.operators.loops import loop_segments, with_context
from intakeflow.plans.claims import clm_fields_of, diagnoses_of, line_adjustments_of, typed_lines
from intakeflow.session import new_folder
from intakeflow.sources.tables import edi_lines
from intakeflow.streaming.common import path_exists

#: Each table's parent and the amount that its control total sums.
TABLES = {
    "claims": (None, "clm02"),
    "lines": ("claims", "charge"),
    "diagnoses": ("claims", None),
    "adjustments": ("lines", "adj_amount"),
    "remarks": ("lines", None),
}
PARENT_KEYS = {"claims": ["file_name", "claim_no"], "lines": ["file_name", "line_no"]}


def claim_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The five tables of some claim files, all from one stored aggregation."""
    units = cut_lineage(C.claim_units(with_context(loop_segments(lines))))
    claims, service = C.claims_of(units), C.lines_of(units)
    return {
        "claims": clm_fields_of(claims),
        "lines": typed_lines(service).drop("gs_el", "clm_el", "n_cas"),
        "diagnoses": diagnoses_of(claims),
        "adjustments": line_adjustments_of(service),
        "remarks": service.select("file_name", "line_no", F.explode_outer(C.remark_codes("moa_el")).alias("remark_code")),
    }


def _loads(spark: SparkSession, path: str) -> DataFrame:
    """The last load of each file: (file_name, number, load)."""
    if not path_exists(spark, f"{path}/files"):
        return spark.createDataFrame([], "file_name string, number long, load string")
    files = spark.read.option("basePath", f"{path}/files").parquet(f"{path}/files/load=*")
    return files.groupBy("file_name").agg(F.max(F.struct("number", "load")).alias("l")).select("file_name", "l.*")


def load_claim_files(spark: SparkSession, lines: DataFrame, path: str) -> None:
    """Load some claim files, given as a line table, into the tables at ``path``; files loaded before are replaced."""
    number = (_loads(spark, path).agg(F.max("number")).first()[0] or 0) + 1
    load = f"load=n{uuid.uuid4().hex}"
    for name, table in claim_tables(lines).items():
        table.write.parquet(f"{path}/{name}/{load}")
        parent = TABLES[name][0]
        if parent:
            keys = PARENT_KEYS[parent]
            parents = spark.read.parquet(f"{path}/{parent}/{load}").select(*keys)
            orphans = spark.read.parquet(f"{path}/{name}/{load}").join(parents, keys, "left_anti").limit(1).count()
            if orphans:
                raise ValueError(f"{name} has rows without a row in {parent}")
    lines.select("file_name").distinct().withColumn("number", F.lit(number).cast("long")).write.parquet(f"{path}/files/{load}")


def read_claim_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One of the tables at ``path`` as the last load of each file left it."""
    rows = spark.read.option("basePath", f"{path}/{name}").parquet(f"{path}/{name}/load=*")
    return rows.join(_loads(spark, path).select("file_name", "load"), ["file_name", "load"], "left_semi").drop("load")


def control_totals(spark: SparkSession, path: str) -> DataFrame:
    """Rows and summed amounts of each loaded file in each table; tables without amounts have null there."""
    totals = None
    for name, (_, amount) in TABLES.items():
        value = F.lit(None).cast("decimal(18,2)")
        if amount:
            text = F.col(amount).cast("string")
            value = F.when(text.rlike(DECIMAL_PATTERN), F.round(text.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)"))
        one = read_claim_table(spark, path, name).select("file_name", F.lit(name).alias("table_name"), F.lit(1).alias("n"), value.alias("amount"))
        totals = one if totals is None else totals.union(one)
    summed = [name for name, (_, amount) in TABLES.items() if amount]
    every = _loads(spark, path).select("file_name", F.explode(F.array(*map(F.lit, TABLES))).alias("table_name"), F.lit(0).alias("n"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    total = F.when(F.col("table_name").isin(summed), F.coalesce(F.sum("amount"), F.lit(0))).cast("decimal(18,2)")
    return totals.union(every).groupBy("file_name", "table_name").agg(F.sum("n").alias("n_rows"), total.alias("total_amount"))


def load_claim_tables(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Load every landed claim file into the tables at ``path`` and return their control totals."""
    path = path or new_folder(spark, "claim-tables")
    load_claim_files(spark, edi_lines(spark, root), path)
    return control_totals(spark, path)
