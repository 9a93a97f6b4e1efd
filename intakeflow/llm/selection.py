"""Picks rows by id without moving their texts where the ids are few enough, and stores intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.session import checkpoint_root

#: Up to so many ids (8 bytes each) are sent to every task; beyond, rows are joined by id.
SENT_IDS = 5_000_000


def select_ids(rows: DataFrame, ids: DataFrame, drop: bool = False, key: str = "doc_id") -> DataFrame:
    """Rows whose ``key`` is among ``ids`` (one column of that name), or with ``drop`` all other rows."""
    ids = ids.distinct().checkpoint()
    return rows.join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, key, "left_anti" if drop else "left_semi")


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written to a new folder beside the checkpoints: takes less room than checkpoint() for large tables."""
    path = f"{checkpoint_root(rows.sparkSession)}/table-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to differ from all columns of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
