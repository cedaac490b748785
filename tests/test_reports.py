"""Report catalogue against plain SQL over the same tables (DuckDB)."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import food, reports
from tillroll.sources.tables import SALE_SCHEMA
from oracle import compare, duck

CASES = [
    (reports.total_revenue, reports.TOTAL_REVENUE_SQL),
    (reports.customer_revenue, reports.CUSTOMER_REVENUE_SQL),
    (reports.product_revenue, reports.PRODUCT_REVENUE_SQL),
    (reports.branch_revenue, reports.BRANCH_REVENUE_SQL),
    (reports.category_revenue, reports.CATEGORY_REVENUE_SQL),
    (reports.state_revenue, reports.STATE_REVENUE_SQL),
    (reports.regional_sales, reports.REGIONAL_SALES_SQL),
    (reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    (reports.monthly_revenue_calendar, reports.MONTHLY_REVENUE_CALENDAR_SQL),
    (reports.quarterly_revenue, reports.QUARTERLY_REVENUE_SQL),
    (reports.daily_sales_trend, reports.DAILY_SALES_TREND_SQL),
    (reports.highest_spending_customer, reports.HIGHEST_SPENDING_CUSTOMER_SQL),
    (reports.highest_spending_name, reports.HIGHEST_SPENDING_NAME_SQL),
    (reports.highest_revenue_branch, reports.HIGHEST_REVENUE_BRANCH_SQL),
    (reports.top_customers, reports.TOP_CUSTOMERS_SQL),
    (reports.top_products, reports.TOP_PRODUCTS_SQL),
    (reports.top_branches, reports.TOP_BRANCHES_SQL),
    (reports.customer_ranking, reports.CUSTOMER_RANKING_SQL),
    (reports.branch_ranking, reports.BRANCH_RANKING_SQL),
    (reports.top_product_per_category, reports.TOP_PRODUCT_PER_CATEGORY_SQL),
    (reports.running_revenue, reports.RUNNING_REVENUE_SQL),
    (reports.sale_vs_average, reports.SALE_VS_AVERAGE_SQL),
    (reports.customers_above_average, reports.CUSTOMERS_ABOVE_AVERAGE_SQL),
    (reports.membership_purchase_trend, reports.MEMBERSHIP_PURCHASE_TREND_SQL),
    (reports.product_dashboard, reports.PRODUCT_DASHBOARD_SQL),
    (reports.branch_dashboard, reports.BRANCH_DASHBOARD_SQL),
    (reports.purchase_frequency, reports.PURCHASE_FREQUENCY_SQL),
    (reports.view_top_customers, reports.VIEW_TOP_CUSTOMERS_SQL),
    (reports.view_customer_revenue, reports.VIEW_CUSTOMER_REVENUE_SQL),
    (reports.view_branch_revenue, reports.VIEW_BRANCH_REVENUE_SQL),
    (reports.view_sales_report, reports.VIEW_SALES_REPORT_SQL),
    (reports.date_dimension, reports.DATE_DIMENSION_SQL),
    (reports.weekly_sales_trend, reports.WEEKLY_SALES_TREND_SQL),
    (food.food_total_revenue, food.FOOD_TOTAL_REVENUE_SQL),
    (food.food_customer_spend, food.FOOD_CUSTOMER_SPEND_SQL),
    (food.food_category_revenue, food.FOOD_CATEGORY_REVENUE_SQL),
    (food.status_revenue, food.STATUS_REVENUE_SQL),
    (food.orders_per_customer, food.ORDERS_PER_CUSTOMER_SQL),
    (food.orders_since, food.ORDERS_SINCE_SQL),
    (food.delivered_orders, food.DELIVERED_ORDERS_SQL),
    (food.food_highest_spending_customer, food.FOOD_HIGHEST_SPENDING_CUSTOMER_SQL),
    (food.food_top_customers, food.FOOD_TOP_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, which, fn, sql):
    import os
    data_dir = os.path.join(data_root, which)
    compare(fn(spark, data_dir), duck(data_dir), sql)


def test_views_are_registered(spark, sf_small):
    reports.view_branch_revenue(spark, sf_small)
    assert spark.table("branch_revenue").count() > 0
    food.food_customer_spend(spark, sf_small)
    assert spark.table("customer_sales_report").count() > 0


SKEW_SENSITIVE = [(reports.view_sales_report, reports.VIEW_SALES_REPORT_SQL),
                  (food.orders_since, food.ORDERS_SINCE_SQL),
                  (reports.customer_ranking, reports.CUSTOMER_RANKING_SQL)]


@pytest.mark.parametrize("fn,sql", SKEW_SENSITIVE, ids=[f.__name__ for f, _ in SKEW_SENSITIVE])
def test_hot_key_paths_with_many_partitions(spark, data_root, fn, sql):
    """With 200 shuffle partitions the walk-in customer counts as hot and is split off."""
    import os
    from tillroll.operators.joins import hot_keys
    from tillroll.sources.tables import Warehouse
    data_dir = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        assert 1 in hot_keys(Warehouse(spark, data_dir).sales, "customer_id")
        compare(fn(spark, data_dir), duck(data_dir), sql)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_week_over_new_year_is_one_row(spark, scratch):
    day = dt.date
    dates = [day(2024, 12, 29), day(2024, 12, 30), day(2025, 1, 1), day(2025, 1, 6), day(2024, 1, 1)]
    spark.createDataFrame([(n, 1, 1, 1, 1, d, Decimal(1)) for n, d in enumerate(dates)],
                          SALE_SCHEMA).write.parquet(f"{scratch}/sale_records.parquet")
    spark.createDataFrame([(d, d.isocalendar().week, d.year) for d in dates],
                          "date date, week_no bigint, year bigint"
                          ).write.parquet(f"{scratch}/calendar_days.parquet")
    got = [(r.year, r.week_no, r.transactions)
           for r in reports.weekly_sales_trend(spark, scratch).collect()]
    assert got == [(2024, 1, 1), (2024, 52, 1), (2025, 1, 2), (2025, 2, 1)]


def test_dashboard_counts_invoices_without_carrying_texts(spark, tmp_path):
    # Made up: branch 5 is listed under two places, one of which has a second branch.
    place = lambda k, name: (k, name, "c", None, "r", "m")
    spark.createDataFrame([place(5, "a"), place(5, "b"), place(6, "b")], "branch_id long, branch_name string, "
                          "city string, state string, region string, manager_name string"
                          ).write.parquet(f"{tmp_path}/branches.parquet")
    spark.createDataFrame([(1, 5, 2, None), (1, 6, 3, None), (2, 6, 4, None)], "sale_id long, branch_id long, "
                          "quantity long, total_amount decimal(12,2)").write.parquet(f"{tmp_path}/sale_records.parquet")
    got = reports.branch_dashboard(spark, str(tmp_path))
    assert sorted((r.branch_name, r.total_invoices, r.items_sold) for r in got.collect()) == [("a", 1, 2), ("b", 2, 9)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "Aggregate" in x and "sale_id" in x and "manager_name" in x]
