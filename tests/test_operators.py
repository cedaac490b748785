"""Operators on small hand-built rows: skew-split joins, prefix sums, ranks, merges."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.joins import hot_keys, split_join
from tillroll.operators.ordering import prefix_sum, rank_desc


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_split_join_equals_plain_join(spark):
    # One key holds most fact rows; the dimension repeats a key and lacks one.
    facts = spark.createDataFrame(
        [(i, 1 if i % 3 else (i % 7) + 2) for i in range(300)] + [(999, None)],
        "sale_id bigint, customer_id bigint")
    dim = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (3, "c"), (5, "e")],
                                "customer_id bigint, name string")
    assert hot_keys(facts, "customer_id", sample=1.0, share=0.3) == [1]
    assert hot_keys(facts, "customer_id", sample=1.0, share=0.3, min_sampled=1000) == []
    for how in ["inner", "left", "left_anti", "left_semi"]:
        plain = facts.join(dim, "customer_id", how)
        split = split_join(facts, dim, "customer_id", how, hot=[1, 2])
        assert split.columns == plain.columns
        assert _bag(split) == _bag(plain), how


def test_hot_and_missing_keys_are_dealt_over_many_tasks(spark):
    """Orphan checks and staged-file checks on rows of which most share a key or have none."""
    from tillroll.operators.keys import orphans
    from tillroll.plans.quality import file_checks
    rows = [("a.csv", i, None if i % 10 == 0 else i, 1 if i % 3 else None, 5, 7)
            for i in range(3000)] + [("b.csv", 1, 1, 44, 6, None), ("b.csv", 1, 1, 44, 6, None)]
    staged = spark.createDataFrame(rows, "file_name string, line_no bigint, sale_id bigint, "
                                         "customer_id bigint, product_id bigint, branch_id bigint")
    known = spark.createDataFrame([(1, 5, 7), (1, None, None)],
                                  "customer_id bigint, product_id bigint, branch_id bigint")
    assert orphans(staged, known, "customer_id").count() == 1000 + 2
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        dim = known.select("customer_id").distinct().hint("merge")
        per_task = [r["count"] for r in
                    split_join(staged, dim, "customer_id", "left", hot={1: 0.6})
                    .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(per_task) == 3002 and max(per_task) < 1500
    history = spark.createDataFrame([(1,), (2,), (2,)], "sale_id bigint")
    got = {r.file_name: tuple(r)[1:] for r in
           file_checks(staged, history, known, known, known).collect()}
    assert got == {"a.csv": (3000, 300, 1, 1000, 0, 0, 2698, 2), "b.csv": (1, 0, 1, 1, 1, 1, 0, 1)}


def test_prefix_sum_matches_window_with_ties_and_nulls(spark):
    from pyspark.sql import Window
    rows = [(i, dt.date(2026, 1, 1 + i % 5) if i % 11 else None,
             None if i < 3 or i % 13 == 0 else Decimal(i)) for i in range(200)]
    rows += [(5, dt.date(2026, 1, 1), Decimal(1))]  # a repeated (date, id) pair
    df = spark.createDataFrame(rows, "sale_id bigint, sale_date date, amount decimal(12,2)")
    order = [F.col("sale_date").asc_nulls_last(), F.col("sale_id").asc_nulls_last()]
    got = prefix_sum(df, order, "amount", "running", partitions=7)
    w = Window.orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("running", F.sum("amount").over(w))
    assert _bag(got.select("sale_id", "sale_date", "amount", "running")) == _bag(want)


def test_rank_desc_matches_rank(spark):
    from pyspark.sql import Window
    rows = [(i, None if i % 17 == 0 else Decimal(i % 9)) for i in range(120)]
    df = spark.createDataFrame(rows, "k bigint, v decimal(12,2)")
    got = rank_desc(df, "v", "r")
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert _bag(got.select("k", "v", F.col("r").cast("int"))) == \
        _bag(want.select("k", "v", F.col("r").cast("int")))


def test_prefix_sum_sizes_ranges_from_rows(spark, monkeypatch):
    from pyspark.sql import Window
    from tillroll.operators import ordering
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 7)
    df = spark.createDataFrame([(i, i % 13, None if i % 5 == 0 else i) for i in range(150)],
                               "id bigint, k bigint, v bigint")
    assert ordering._range_count(df) == 22
    order = [F.col("k").asc(), F.col("id").asc()]
    got = ordering.prefix_sum(df, order, "v", "run")
    w = Window.orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("run", F.sum("v").over(w))
    assert _bag(got.select("id", "k", "v", "run")) == _bag(want)
