"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Stages are written
to the session's checkpoint folder and read again, so a stage that fails or
loses executors starts from stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starhouse.config import checkpoint_dir, join_path, warehouse_root
from starhouse.llm import jobs

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("near_duplicates", jobs.without_near_duplicates),
    ("personal_data", jobs.without_personal_data),
    ("mixing", jobs.mixed_sources),
    ("packing", jobs.packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the last one's rows."""
    folder = join_path(checkpoint_dir(spark) or warehouse_root(spark), f"corpus-{uuid.uuid4()}")
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = join_path(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
