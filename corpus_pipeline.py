"""Preparing a training corpus: filter, remove near duplicates, mix and pack.

``STAGES`` lists the stages in order.  Each takes the documents that its
predecessor kept and returns the documents it keeps, with the same columns; the
last returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import stages
from tillroll.session import new_work_dir
from tillroll.sources.tables import read_table

STAGES = [
    ("quality rules", stages.keep_by_rules),
    ("quality classifier", stages.keep_by_quality),
    ("near duplicates", stages.keep_one_of_each),
    ("source mix", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
