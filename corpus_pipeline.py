"""A pipeline that turns raw documents into a training mixture.

Each stage takes ``(spark, docs, tables_folder)`` and returns what it keeps; its result is
written as Parquet and read again before the next stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quern.llm import jobs
from quern.session import checkpoint_root
from quern.sources.tables import read_table

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("near duplicates", jobs.drop_near_duplicates),
    ("benchmark leaks", jobs.drop_benchmark_leaks),
    ("secrets", jobs.mask_document_secrets),
    ("mixture", jobs.mix_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Intermediate tables lie in a new folder of each run, below the shared checkpoint folder.
    """
    folder = f"{checkpoint_root(spark)}/quern/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
