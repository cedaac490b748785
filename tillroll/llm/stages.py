"""Pipeline stages: each takes ``(spark, docs, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import read_table
from .labelled import fold_of
from .mixing import mix_documents
from .packing import pack_documents
from .quality_rules import keep_documents
from .queries import tokenizer_json
from .sketch_join import near_duplicates
from .subwords import score_quality


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the adaptive quality rules keep."""
    return keep_documents(docs)


def keep_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels table."""
    scored = score_quality(docs, read_table(spark, data_dir, "labels"), learn=fold_of(5) != 0)
    return scored.where("predicted = 1").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest id.

    Groups depend on the texts alone, so different texts that share an id all
    stay, and so does a document without an id, unless its group has one with an
    id.  Texts without words are no duplicates of each other; of those that
    share an id one stays.  Other columns come through, whatever their names.
    """
    folder = new_work_dir(spark, "groups")
    (docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("_row"))
     .write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "doc.text"))
    wordless = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    # One bit a row says which stay. That is so little that Spark can send it to the texts,
    # where a list of rows would soon have all texts shuffled.
    run, bit = F.shiftright("first._row", 6), F.col("first._row").bitwiseAND(63).cast("int")
    (groups.withColumnRenamed("doc_id", "_row").join(rows.select("_row", "doc.doc_id"), "_row")
     .groupBy(wordless.alias("wordless"), F.when(wordless.isNull(), F.col("component_id")).alias("group"))
     .agg(F.min(order).alias("first")).select(run.alias("_run"), bit.alias("bit"))
     .groupBy("_run").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("_kept"))
     .write.parquet(f"{folder}/kept"))
    return (rows.withColumn("_run", F.shiftright("_row", 6))
            .join(spark.read.parquet(f"{folder}/kept"), "_run")
            .where(F.getbit("_kept", F.col("_row").bitwiseAND(63).cast("int")) == 1).select("doc.*"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources reads them."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(docs, tokenizer_json())
