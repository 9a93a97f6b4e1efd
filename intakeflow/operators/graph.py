"""Iterative graph operators expressed as repeated joins and aggregations.

Both loops run one distributed job per round and stop when nothing changes;
no round gathers a whole component or chain in one place. Lineage is cut each
round with ``checkpoint()`` into the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of any executor, unlike cached
    blocks or local checkpoints.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, node: str, key: str, label: str = "component") -> DataFrame:
    """Components of the bipartite graph node -- key: every node gets the smallest node of its component.

    ``edges`` has one row per (node, key) link; nodes must be orderable (a struct
    works). Labels are propagated node -> key -> node with partially aggregated
    ``min`` until they stop changing, so a key shared by many nodes is reduced
    map-side before its shuffle.
    """
    # The links are read every round: materialise them once.
    e = cut_lineage(edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct())
    labels = e.select("n").distinct().withColumn("lab", F.col("n"))
    labels = cut_lineage(labels)
    while True:
        per_key = e.join(labels, "n").groupBy("k").agg(F.min("lab").alias("klab"))
        new = (
            e.join(per_key, "k")
            .groupBy("n")
            .agg(F.min("klab").alias("cand"))
            .join(labels, "n")
            .select("n", F.least("lab", "cand").alias("lab"), (F.col("cand") < F.col("lab")).alias("changed"))
        )
        new = cut_lineage(new)
        if new.filter("changed").limit(1).count() == 0:
            return new.select(F.col("n").alias(node), F.col("lab").alias(label))
        labels = new.drop("changed")


def follow_parents(nodes: DataFrame, by: list[str]) -> DataFrame:
    """Walk each node's chain of parents to the top.

    ``nodes``: by..., ``id`` (unique within ``by``), ``name`` (text for the
    path), ``parent`` (id of the parent, null for a root) and ``has_parent_ref``
    (the node names a parent; true with a null ``parent`` means the reference
    matches nothing).

    Returns by..., id, ``path`` (names from the topmost node reached down to the
    node), ``chain`` (ids from the node up to the topmost one), ``top`` (id of that
    one), ``broken`` (a reference matched nothing or the chain revisited a node). Each round extends every unfinished chain by
    one parent with one join; a chain never revisits a node, so the walk ends.
    """
    nodes = cut_lineage(nodes)  # read every round
    edges = nodes.select(*by, F.col("id").alias("cur"), F.col("parent").alias("up"),
                         F.col("has_parent_ref").alias("ref"))
    names = nodes.select(*by, F.col("id").alias("up"), F.col("name").alias("up_name"))
    state = nodes.select(
        *by,
        "id",
        F.col("id").alias("cur"),
        F.array("name").alias("path"),
        F.array("id").alias("seen"),
        F.lit(False).alias("broken"),
        F.lit(False).alias("done"),
    )
    finished = None
    while True:
        step = state.join(edges, [*by, "cur"], "left").join(names, [*by, "up"], "left")
        root = ~F.coalesce(F.col("ref"), F.lit(False))
        dangling = F.col("ref") & F.col("up").isNull()
        loop = F.col("up").isNotNull() & F.array_contains("seen", F.col("up"))
        done_now = root | dangling | loop
        step = step.select(
            *by,
            "id",
            F.when(done_now, F.col("cur")).otherwise(F.col("up")).alias("cur"),
            F.when(done_now, F.col("path")).otherwise(F.concat(F.array("up_name"), F.col("path"))).alias("path"),
            F.when(done_now, F.col("seen")).otherwise(F.concat(F.col("seen"), F.array("up"))).alias("seen"),
            (dangling | loop).alias("broken"),
            done_now.alias("done"),
        )
        step = cut_lineage(step)
        out = step.filter("done")
        finished = out if finished is None else finished.unionByName(out)
        state = step.filter(~F.col("done"))
        if state.limit(1).count() == 0:
            break
    return finished.select(*by, "id", "path", F.col("seen").alias("chain"), F.col("cur").alias("top"), "broken")
