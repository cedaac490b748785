"""Jobs that apply the operators to the tables of one folder.

Each takes ``(spark, data_dir)``, reads whole tables and returns one row per
document, conversation or query vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .context_mixing import score_texts
from .labelled import fold_of
from .language_id import identify_languages
from .mixing import mix_report
from .neighbours import nearest
from .packing import pack_documents
from .quality_rules import judge
from .sketch_join import near_duplicates
from .subwords import score_quality
from .token_counts import count_tokens
from .toxicity import score_toxicity

TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """Contents of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of all documents takes from each document."""
    return mix_report(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_json())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the rules of its group keep it."""
    return judge(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is never learned from."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = score_quality(docs.select("doc_id", "text"), labels, learn=fold_of(5) != 0)
    return scored.select("row.doc_id", "score", "predicted").select(
        "doc_id", (fold_of(5) == 0).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the documents is never learned from."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scored = score_toxicity(docs, labels, learn=fold_of(3) != 1)
    return scored.select("doc_id", (fold_of(3) == 1).alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the documents is never learned from."""
    scored = score_texts(read_table(spark, data_dir, "documents"), learn=fold_of(10) != 0)
    return scored.select("doc_id", (fold_of(10) == 0).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "bits_per_byte")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others."""
    return nearest(read_table(spark, data_dir, "embeddings"), is_query=F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is never learned from."""
    named = identify_languages(read_table(spark, data_dir, "documents"), learn=fold_of(3) != 1)
    return named.select("doc_id", (fold_of(3) == 1).alias("held_out"), "lang_pred", "score",
                        "ambiguous")
