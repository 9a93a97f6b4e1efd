"""Landing-zone tables stored as Parquet, one folder of ``<name>.parquet`` files per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def edi_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "edi_lines")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def xml_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "xml_lines")


def trigger_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trigger_lines")


def run_params(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_params")
