"""Bounded, reproducible samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                    per_class: int) -> list[tuple[str, int]]:
    """Whole texts with label 0 or 1, at most ``per_class`` documents of each.

    ``usable`` selects the documents that may be learned from.  Among them the
    ones with the smallest hash of the id are taken, so a rerun learns from
    the same documents.  Only this bounded sample comes to the driver.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .where(usable & F.col("label").isin(0, 1)))
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(per_class) for k in (0, 1)]
    picked = F.broadcast(chosen[0].union(chosen[1]).distinct())  # at most 2 * per_class ids
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(picked, "doc_id").select("text", "label", "doc_id").collect())
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"]))]
