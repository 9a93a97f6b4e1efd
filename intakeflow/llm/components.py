"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest of them: the larger neighbours, or else the smaller ones with the node itself.

    The minima are stored before they are joined back, so that Spark can split the links of a node with very many.
    """
    if larger:
        near = links.union(links.select("b", "a"))
        least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")).checkpoint()
        return near.join(least, "a").filter("b > a").select("b", F.col("least").alias("a")).filter("a < b").select("a", "b").distinct()
    least = links.groupBy("b").agg(F.min("a").alias("least")).checkpoint()
    joined = links.join(least, "b")
    return joined.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b")).filter("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (id, component_id).

    ``links`` has columns a and b. Stars of larger and of smaller neighbours are formed in turn,
    so a chain needs a number of rounds that grows with the logarithm of its length.
    Links with a null end and links of a node to itself count for nothing.
    """
    links = links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        links = _stars(_stars(links, larger=True), larger=False).checkpoint()
    return links.groupBy("b").agg(F.min("a").alias("a")).select(F.col("b").alias("id"), F.col("a").alias("component_id")).union(links.select("a", "a").distinct())
