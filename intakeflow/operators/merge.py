"""Upserts into persistent tables.

``latest_per_key`` is the pure merge rule: for every key keep the row of the
latest version (a partially aggregated ``max_by``, so a hot key never gathers in
one task). ``replace_groups`` replaces whole groups of rows (all lines of a
claim) by the latest version of the group.

``VersionedTable`` stores a table as immutable snapshots under one folder on
the shared file system (``<path>/v=<n>``). A merge reads the newest snapshot,
merges a batch into it and writes the next snapshot, so a failed merge leaves
the previous snapshot intact and a merge is never read and overwritten at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (a tuple of columns)."""
    others = [c for c in df.columns if c not in keys]
    v = F.struct(*[F.col(c) for c in version])
    return df.groupBy(*keys).agg(F.max_by(F.struct(*others), v).alias("_r")).select(*keys, "_r.*")


def replace_groups(current: DataFrame, incoming: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """Replace every group (rows sharing ``keys``) by its latest version.

    For each key the version of the table is the greatest ``version`` among the
    current rows and the incoming rows; only rows of that version are kept, so
    rows missing from a newer delivery disappear and re-applying a delivery
    changes nothing.
    """
    both = current.unionByName(incoming)
    v = F.struct(*[F.col(c) for c in version])
    winners = both.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(v).alias("_win"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return both.join(winners, same).filter(v == F.col("_win")).select(*both.columns).dropDuplicates()


class VersionedTable:
    """A table kept as numbered snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), p

    def versions(self, broken: bool = False) -> list[int]:
        """The numbers of all snapshots; with ``broken``, also of those whose writing broke off."""
        fs, p = self._fs()
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("v=") and (broken or fs.exists(st.getPath().suffix("/_SUCCESS"))):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, schema: str | None = None, upto: int | None = None) -> DataFrame | None:
        """The newest snapshot, or the newest one not above ``upto``."""
        vs = [v for v in self.versions() if upto is None or v <= upto]
        if not vs:
            return self.spark.createDataFrame([], schema) if schema else None
        return self.spark.read.parquet(f"{self.path}/v={vs[-1]}")

    def write_next(self, df: DataFrame) -> int:
        vs = self.versions(broken=True)
        n = (vs[-1] + 1) if vs else 1
        df.write.parquet(f"{self.path}/v={n}")
        return n
