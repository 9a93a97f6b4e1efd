"""Turns raw documents into a training corpus: filter, de-duplicate, decontaminate, mix and tokenize.

Each stage is a function of (spark, documents, folder of tables) whose result is written as
Parquet and read again as the documents of the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from intakeflow.llm.leaks import drop_contaminated
from intakeflow.llm.mixing import mix_sources
from intakeflow.llm.near_duplicates import keep_one_of_each
from intakeflow.llm.quality import keep_good
from intakeflow.llm.tokens import write_tokens
from intakeflow.session import checkpoint_root

STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_contaminated),
    ("source mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents table and returns the last one's result."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, documents, root).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
