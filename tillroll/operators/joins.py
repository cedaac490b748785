"""Joins of a large fact to a large dimension on a skewed key.

When the dimension is too big to broadcast, Spark shuffles both sides on the
key, and every fact row of a hot key (the walk-in customer holds a tenth of
all sales; assume a single key may hold a third) lands in one task.  So do
all rows without a key, which an outer or anti join has to keep.
``split_join`` adds a salt to the join key: rows of a hot key are dealt over
as many salts as the key holds shares of a task, and only that key's
dimension rows are repeated once per salt; rows without a key match nothing
and are dealt over all salts.  The result is the exact join whatever the
sample says: the sample only decides how finely a key is dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def _shuffle_partitions(df: DataFrame) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def key_shares(facts: DataFrame, key: str, *, sample: float = 0.01, share: float | None = None,
               min_sampled: int = 20, seed: int = 17) -> dict:
    """Hot keys of ``facts`` with their share of the rows, estimated from a sample.

    A key is hot from ``share`` on, by default one shuffle partition's fair
    part of the rows, so there are never more hot keys than shuffle
    partitions.  A key also needs ``min_sampled`` sampled rows, so sampling
    noise on small inputs does not mark keys hot.
    """
    share = share or 1.0 / _shuffle_partitions(facts)
    sampled = facts.select(key).sample(fraction=sample, seed=seed)
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0]
    if not total:
        return {}
    hot = (counts.filter(F.col(key).isNotNull() & (F.col("_n") >= share * total)
                         & (F.col("_n") >= min_sampled))
                 .orderBy(F.col("_n").desc()))
    return {row[0]: row[1] / total for row in hot.select(key, "_n").collect()}


def hot_keys(facts: DataFrame, key: str, **options) -> list:
    """The hot keys of ``facts``, largest first (see ``key_shares``)."""
    return list(key_shares(facts, key, **options))


def split_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner",
               hot: dict | Iterable | None = None) -> DataFrame:
    """``facts.join(dim, key, how)`` with hot keys and missing keys dealt over many tasks.

    ``how`` is a join that keeps the fact side: inner, left, left_semi or
    left_anti.  ``hot`` gives the hot keys with their shares (without shares
    each is dealt over all tasks); by default they are found from a sample.
    Pass ``{}`` for a key known to be even but for missing values.  Columns
    come out as the plain join's would.
    """
    parts = _shuffle_partitions(facts)
    if hot is None:
        hot = key_shares(facts, key)
    shares = hot if isinstance(hot, dict) else dict.fromkeys(hot, 1.0)
    # The salt follows from the row itself, so a recomputed task deals its rows out alike.
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in facts.columns])
    salts = F.lit(1)
    if shares:
        schema = StructType([StructField(key, facts.schema[key].dataType),
                             StructField("_salts", IntegerType())])
        table = F.broadcast(facts.sparkSession.createDataFrame(
            [(k, math.ceil(s * parts) + 1) for k, s in shares.items()], schema))
        facts, dim = facts.join(table, key, "left"), dim.join(table, key, "left")
        salts = F.coalesce(F.col("_salts"), F.lit(1))
    dealt = F.when(F.col(key).isNull(), F.lit(parts)).otherwise(salts)
    facts = facts.withColumn("_salt", F.pmod(row_hash, dealt).cast("int")).drop("_salts")
    dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("_salts")
    return facts.join(dim, [key, "_salt"], how).drop("_salt")
