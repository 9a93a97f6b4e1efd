"""Shared fixtures: one local Spark session and helpers that build line tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

LINE_SCHEMA = "file_name string, line_no bigint, line string, file_mtime timestamp_ntz"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("intakeflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="intakeflow-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def lines_of(spark, files: dict[str, list[str]], mtime: dt.datetime | dict | None = None):
    """A line table from {file_name: [line, ...]}; line_no counts from 1."""
    rows = []
    for name, lines in files.items():
        t = mtime.get(name) if isinstance(mtime, dict) else mtime
        t = t or dt.datetime(2026, 3, 1, 12, 0)
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line, t))
    return spark.createDataFrame(rows, LINE_SCHEMA)


def wrap(text: str, width: int) -> list[str]:
    """Cut text into fixed-width lines, segments split mid-way."""
    flat = text.replace("\n", "")
    return [flat[i : i + width] for i in range(0, len(flat), width)]


def landing(folder, **tables) -> str:
    """Write line tables to a landing folder and return its path."""
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def interchange(*transactions: str, sender: str = "SND", control: int = 1) -> str:
    """A made-up claim interchange around the segments of some transactions, each ending in ~."""
    body = "".join(f"ST*837*{k}*X~BHT*0019*00*B{k}*20260115*1200*CH~{t}SE*9*{k}~" for k, t in enumerate(transactions, start=1))
    return f"ISA*00*X~GS*HC*{sender}*RCV*20260115*1200*{control}*X*V~{body}GE*1*{control}~IEA*1*X~"
