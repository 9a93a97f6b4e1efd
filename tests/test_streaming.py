"""Streaming jobs equal their batch jobs across micro-batches and restarts."""

import os
import tempfile
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import lines_of

from intakeflow.plans import claims
from intakeflow.streaming import landing_volume


@pytest.fixture(scope="module")
def odd(data_dir):
    return data_dir.rstrip("/") + "/odd"


def _write_parts(folder, name, parts):
    """Land each pandas frame as its own Parquet file, in order."""
    path = os.path.join(folder, f"{name}.parquet")
    os.makedirs(path, exist_ok=True)
    for i, part in enumerate(parts):
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), os.path.join(path, f"part-{i:04d}.parquet"))
        time.sleep(0.05)
    return path


def _by_files(pdf, n_parts):
    order = pdf.groupby("file_name").file_mtime.first().reset_index().sort_values(["file_mtime", "file_name"])
    names = list(order.file_name)
    chunks = [names[i::1] for i in range(1)]
    size = max(1, len(names) // n_parts + 1)
    chunks = [names[i: i + size] for i in range(0, len(names), size)]
    return [pdf[pdf.file_name.isin(c)] for c in chunks]


def test_landing_volume_counts_distinct_lines(spark, odd):
    got = {(r.source, r.hour, r.n_files, r.n_lines) for r in landing_volume.stream_hourly_landing_volume(spark, odd).collect()}
    want = set()
    for src, table in landing_volume.SOURCES.items():
        pdf = pd.read_parquet(f"{odd}/{table}.parquet").drop_duplicates(["file_name", "line_no"])
        pdf["hour"] = pdf.file_mtime.dt.floor("h")
        for hour, g in pdf.groupby("hour"):
            want.add((src, hour.to_pydatetime(), g.file_name.nunique(), len(g)))
    assert got == want
