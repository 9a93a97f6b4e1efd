"""The blocked running scan equals a plain window over the whole partition."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from intakeflow.operators import scan
from intakeflow.operators.scan import count_of, first_of, last_of, running_aggregates, sum_of


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for key in ["a", "b", "hot"]:
        m = n * (5 if key == "hot" else 1)
        pos = sorted(rnd.sample(range(m * 3), m))  # positions skip, as line numbers may
        for p in pos:
            v = rnd.choice([None, "x", "y", "z"])
            rows.append((key, p, v, rnd.randint(0, 3)))
    return rows


def test_blocked_scan_matches_single_window(spark):
    df = spark.createDataFrame(_rows(), "k string, pos long, v string, n int")
    aggs = [
        count_of("cnt", F.col("v") == "x"),
        sum_of("tot", F.col("n")),
        sum_of("tot_before", F.col("n"), exclusive=True),
        last_of("last_v", F.col("v")),
        last_of("prev_v", F.col("v"), exclusive=True),
        first_of("first_v", F.col("v")),
    ]
    blocked = running_aggregates(df, ["k"], "pos", aggs, block_size=7)
    w = Window.partitionBy("k").orderBy("pos")
    incl = w.rowsBetween(Window.unboundedPreceding, 0)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select(
        "k", "pos", "v", "n",
        F.coalesce(F.sum(F.when(F.col("v") == "x", 1).otherwise(0)).over(incl), F.lit(0)).alias("cnt"),
        F.coalesce(F.sum("n").over(incl), F.lit(0)).alias("tot"),
        F.coalesce(F.sum("n").over(excl), F.lit(0)).alias("tot_before"),
        F.last("v", True).over(incl).alias("last_v"),
        F.last("v", True).over(excl).alias("prev_v"),
        F.first("v", True).over(incl).alias("first_v"),
    )
    cols = ["k", "pos", "cnt", "tot", "tot_before", "last_v", "prev_v", "first_v"]
    a = sorted(map(tuple, blocked.select(*cols).collect()))
    b = sorted(map(tuple, plain.select(*[F.col(c).cast("string") if c in ("cnt", "tot", "tot_before") else c for c in cols]).collect()))
    b = [tuple(int(x) if i in (2, 3, 4) else x for i, x in enumerate(r)) for r in b]
    assert a == b


def test_blocked_scan_keeps_partitioning(spark):
    df = spark.createDataFrame(_rows(50), "k string, pos long, v string, n int")
    d = df.withColumn("blk", F.floor(F.col("pos") / 16)).repartition("k", "blk")
    out = running_aggregates(d, ["k"], "pos", [count_of("c", F.lit(True))], block="blk")
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The rows are shuffled once, by the explicit repartition (reused by the
    # summary branch); the other exchanges move the one-row-per-block summary.
    assert plan.count("Exchange hashpartitioning(k") <= 3
    assert "ReusedExchange" in plan


def test_partitions_grow_with_the_files_behind_the_rows(spark, tmp_path, monkeypatch):
    lines = spark.range(1000).selectExpr("'f' || id AS file_name", "id AS line_no")
    lines.write.parquet(f"{tmp_path}/lines")
    monkeypatch.setattr(scan, "PARTITION_BYTES", 200)
    stored = spark.read.parquet(f"{tmp_path}/lines")
    assert scan.deal(stored, "file_name").rdd.getNumPartitions() == -(-scan.input_bytes(stored) // 200) > 8


def test_small_partitions_are_not_put_together(spark):
    lines = spark.range(1000).selectExpr("'f' || id AS file_name", "id AS line_no")
    assert scan.deal(lines, "file_name").rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
