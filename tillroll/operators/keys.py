"""Key audits: repeated keys, orphans, and per-key violation counts.

Orphan checks reduce the fact to one row per foreign-key value (with its row
count) before the anti join, so the hot walk-in customer is a single row in
the join rather than a tenth of the fact; the counts are summed afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: str, count_col: str = "record_count") -> DataFrame:
    """Keys carried by two or more rows, with how many rows carry them."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(count_col))
              .filter(F.col(count_col) >= 2))


def orphans(facts: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None,
            skewed: bool = True) -> DataFrame:
    """Fact rows whose ``key`` is NULL or matches no ``dim`` row (left anti join).

    Only the dimension's distinct keys take part, so repeated dimension rows
    cannot multiply the result; hot fact keys are checked map-side.
    """
    from .joins import split_join
    dim_key = dim_key or key
    keys = dim.select(F.col(dim_key).alias(key)).filter(F.col(key).isNotNull()).distinct()
    if not skewed:
        return facts.join(keys, key, "left_anti").select(*facts.columns)
    return split_join(facts, keys, key, "left_anti").select(*facts.columns)


def orphan_count(facts: DataFrame, dim: DataFrame, key: str,
                 dim_key: str | None = None) -> DataFrame:
    """One row: the number of fact rows whose ``key`` is NULL or unknown."""
    per_value = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    missing = orphans(per_value, dim, key, dim_key, skewed=False)
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row: rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = per_key.filter(F.col(key).isNull() | (F.col("_n") > 1))
    return bad.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
