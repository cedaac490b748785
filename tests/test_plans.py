"""Plan shape: JVM-only expressions, pruned scans, no single-partition shuffles of facts."""

import contextlib
import io
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import prefix_sum, rank_desc
from tillroll.plans import food, history, quality, reports


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


ROLLUPS = [reports.customer_revenue, reports.product_revenue, reports.regional_sales,
           reports.category_revenue, reports.daily_sales_trend, reports.top_customers,
           reports.top_product_per_category, reports.membership_purchase_trend,
           reports.purchase_frequency, food.food_customer_spend, quality.duplicate_sale_ids,
           history.change_capture, history.table_before_version]


@pytest.mark.parametrize("fn", ROLLUPS, ids=[f.__name__ for f in ROLLUPS])
def test_no_python_and_no_single_partition(spark, sf_small, fn):
    plan = plan_of(fn(spark, sf_small))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan


def test_fact_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(reports.customer_revenue(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    fact = [s for s in schemas if "total_amount" in s]
    assert fact == ["customer_id:bigint,quantity:bigint,total_amount:decimal(12,2)"]
    assert "IsNotNull(customer_id)" in plan


def test_date_filter_reaches_the_scan(spark, sf_small):
    plan = plan_of(food.orders_since(spark, sf_small))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date", plan)


def test_rollups_aggregate_before_the_join(spark, sf_small):
    plan = plan_of(reports.regional_sales(spark, sf_small))
    tree = plan.split("\n\n(")[0]
    join = tree.index("Join")
    # In the printed tree, nodes below the join come after it: the fact's
    # per-key aggregation must be among them.
    assert "HashAggregate" in tree[join:]


rows = st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(-5, 9))),
                min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_prefix_sum_and_rank_match_global_windows(spark, data):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(data)],
                               "id bigint, k bigint, v bigint")
    order = [F.col("k").asc_nulls_last()]
    got = prefix_sum(df, order, "v", "run", partitions=3)
    w = Window.orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(map(tuple, got.select("id", "run").collect())) == \
        sorted(map(tuple, want.select("id", "run").collect()))
    ranked = rank_desc(df, "v", "r")
    want_r = df.withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    assert sorted(map(tuple, ranked.select("id", F.col("r").cast("int")).collect())) == \
        sorted(map(tuple, want_r.select("id", F.col("r").cast("int")).collect()))
