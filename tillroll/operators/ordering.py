"""Top-k, best-per-group, global ranks and running totals.

Global order questions ("rank every customer", "running revenue over the
whole history") are the one place where a naive window puts all rows into a
single partition.  ``prefix_sum`` keeps them distributed: rows are range
partitioned on the sort keys, each range is summed, the handful of range
totals are turned into offsets, and a window partitioned by range adds each
row's local running sum to its range's offset.  Equal sort keys always share
a range, so peers share one value, as a RANGE frame requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a take-ordered, no full sort)."""
    return df.orderBy(*order).limit(k)


def first_per_group(df: DataFrame, group: list[str], order: list[Column]) -> DataFrame:
    """Exactly one row per group: the first in ``order``.

    Planned with a per-partition group limit before the shuffle, so each
    group sends at most one candidate row per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


# Rows per range bucket of a global prefix sum: each bucket's window sorts
# and holds about this many narrow rows in one task.
ROWS_PER_RANGE = 2_000_000


def _range_count(df: DataFrame) -> int:
    """Number of range buckets: enough that none exceeds ``ROWS_PER_RANGE`` rows.

    One count of the input (answered from Parquet footers for a plain scan)
    sizes the buckets to the data, never below the shuffle partition count.
    """
    floor = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = df.count()
    return max(floor, -(-rows // ROWS_PER_RANGE))


def prefix_sum(df: DataFrame, order: list[Column], value: str, out: str, *,
               count_out: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows sorting before or equal
    to each row in ``order`` (peers included), computed without a global window.

    ``count_out`` (optional) receives the number of non-null values in the
    same frame, so callers can tell "no value reached yet" from zero.
    The result keeps every input row; its type is the sum type of ``value``.
    The offsets table has one row per range bucket, so its broadcast stays
    small (a few hundred thousand rows at 10^12 input rows).
    """
    n = partitions or _range_count(df)
    ranged = reliable_checkpoint(
        df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    # One row per range: bounded by n, so this small window and the
    # broadcast below have a proven size.
    per_range = ranged.groupBy("_range").agg(F.sum(value).alias("_rs"),
                                             F.count(value).alias("_rc"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_rs").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_rc").over(before), F.lit(0)).alias("_offc"))
    local = Window.partitionBy("_range").orderBy(*order).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    value_type = df.schema[value].dataType.simpleString()
    sum_type = F.sum(F.col(value)).over(local)
    with_local = ranged.join(F.broadcast(offsets), "_range").select(
        "*", sum_type.alias("_ls"), F.count(value).over(local).alias("_lc"))
    total_count = F.col("_offc") + F.col("_lc")
    result = with_local.withColumn(
        out, F.when(total_count > 0,
                    F.col("_off") + F.coalesce(F.col("_ls"), F.lit(0))))
    if value_type.startswith("decimal"):
        result = result.withColumn(out, F.col(out).cast(
            with_local.schema["_ls"].dataType.simpleString()))
    if count_out:
        result = result.withColumn(count_out, total_count)
    return result.drop("_range", "_off", "_offc", "_ls", "_lc", "_rs", "_rc")


def rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Competition rank of each row by ``value`` descending (NULL lowest).

    rank = 1 + number of rows with a strictly greater value; rows with equal
    values share a rank and leave a gap; all NULL rows share the rank after
    the last number.  Distinct values are counted first (skew-proof partial
    aggregation) and ranked with ``prefix_sum``; rows take their rank through
    a join on the value that splits off hot values (``operators.joins``),
    and NULL rows take theirs from one scalar, so no value's rows ever meet
    in a single task.
    """
    from .joins import split_join
    columns = df.columns
    # Several jobs read the input (sampling, counting, joining back), so it
    # is materialised once rather than recomputed from its sources each time.
    df = reliable_checkpoint(df)
    known = df.filter(F.col(value).isNotNull())
    counts = known.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = prefix_sum(counts, [F.col(value).desc()], "_n", "_cum")
    ranks = ranked.select(value, (F.col("_cum") - F.col("_n") + 1).cast("bigint").alias(out))
    numbered = split_join(known, ranks, value, "inner").select(*columns, out)
    non_null = counts.agg(F.sum("_n")).first()[0] or 0
    unknown = df.filter(F.col(value).isNull()).withColumn(
        out, F.lit(non_null + 1).cast("bigint"))
    return numbered.unionByName(unknown)
