"""Fact-to-dimension rollups that aggregate before they join.

A report such as "revenue per region" is an inner join of the sales fact to
a dimension followed by a grouping on dimension columns.  Joining first would
shuffle every sale row on a foreign key whose hottest value (the walk-in
customer, a best-selling product) can hold a large share of all rows.
Instead the fact is first reduced to one row per foreign key with partial
(map-side) aggregation, which is immune to key skew, and only those per-key
totals meet the dimension.  Because the measures are sums and counts, the
per-key totals add up to exactly what the row-level join would give, with
the same multiplicity rules: a key that appears on k dimension rows adds its
totals once under each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import money_total


def totals_by_key(facts: DataFrame, key: str, *, units: str | None = "quantity",
                  amount: str | None = "total_amount") -> DataFrame:
    """One row per non-null ``key`` with row count, units and amount totals.

    Columns: key, ``_rows`` (fact rows), ``_units`` (sum of units),
    ``_revenue`` (sum of amounts, NULL when all are NULL) and ``_amounts``
    (count of non-null amounts).  NULL keys never survive an inner join, so
    they are filtered before the scan's output is shuffled.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if units:
        aggs.append(F.sum(units).alias("_units"))
    if amount:
        aggs.append(F.sum(amount).alias("_revenue"))
        aggs.append(F.count(amount).alias("_amounts"))
    return facts.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def rollup(facts: DataFrame, dim: DataFrame, key: str, by: list[str], *,
           dim_key: str | None = None, distinct_keys: str | None = None,
           money_precision: int = 22, units: str | None = "quantity",
           amount: str | None = "total_amount") -> DataFrame:
    """Inner join of ``facts`` to ``dim`` on ``key``, grouped by ``by``.

    ``dim`` must already carry the grouping columns under their output names
    (``by`` may include the key itself).  Returns ``by`` plus ``rows``,
    ``units`` and ``revenue`` (and ``amounts``, the count of non-null
    amounts); with ``distinct_keys`` set, also that column holding the number
    of distinct keys with sales in each group.
    """
    per_key = totals_by_key(facts, key, units=units, amount=amount)
    return rollup_totals(per_key, dim, key, by, dim_key=dim_key, distinct_keys=distinct_keys,
                         money_precision=money_precision, units=units, amount=amount)


def rollup_totals(per_key: DataFrame, dim: DataFrame, key: str, by: list[str], *,
                  dim_key: str | None = None, distinct_keys: str | None = None,
                  money_precision: int = 22, units: str | None = "quantity",
                  amount: str | None = "total_amount") -> DataFrame:
    """``rollup`` from per-key totals already computed by ``totals_by_key``.

    Lets several reports share one pass over the fact: the per-key totals
    are computed (and stored) once and each report only joins and groups
    those small rows.
    """
    dim_key = dim_key or key
    keep = [dim_key] + [c for c in by if c != dim_key]
    d = dim.select(*keep)
    if dim_key != key:
        d = d.withColumnRenamed(dim_key, key)
    joined = per_key.join(d, key, "inner")
    aggs = [F.sum("_rows").alias("rows")]
    if units:
        aggs.append(F.sum("_units").alias("units"))
    if amount:
        aggs.append(money_total("_revenue", money_precision).alias("revenue"))
        aggs.append(F.sum("_amounts").alias("amounts"))
    if distinct_keys:
        aggs.append(F.count_distinct(key).alias(distinct_keys))
    return joined.groupBy(*by).agg(*aggs)
