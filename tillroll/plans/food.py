"""Food-delivery reports over ``food_orders``, the menu and the customer master.

Orders are reduced per customer (or per dish) before they meet the customer
master or the menu, so the walk-in account's share of orders never lands in
one join task.  All statuses count unless a report filters on one, and
status text is compared exactly as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import full_name, ntz_literal
from ..operators.joins import split_join
from ..operators.ordering import top_k
from ..operators.rollup import rollup
from ..sources.tables import Warehouse

_NAME_GROUP = ["customer_id", "first_name", "last_name"]


def _spend_by_customer(w: Warehouse) -> DataFrame:
    """Total spent per (customer_id, first_name, last_name) of the customer master."""
    t = rollup(w.food_orders, w.shoppers.select(*_NAME_GROUP), "customer_id", _NAME_GROUP,
               money_precision=20)
    return t.select(*_NAME_GROUP, full_name().alias("customer_name"),
                    F.col("revenue").alias("total_spent"))


def food_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue of all food orders, every status included."""
    return Warehouse(spark, data_dir).food_orders.agg(
        F.sum("total_amount").alias("total_revenue"))


FOOD_TOTAL_REVENUE_SQL = "SELECT sum(total_amount) AS total_revenue FROM food_orders"


def food_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named view ``customer_sales_report``: customer id, full name, total spent."""
    view = _spend_by_customer(Warehouse(spark, data_dir)).select(
        "customer_id", "customer_name", "total_spent")
    view.createOrReplaceTempView("customer_sales_report")
    return spark.table("customer_sales_report")


FOOD_CUSTOMER_SPEND_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       sum(o.total_amount) AS total_spent
FROM food_orders o JOIN shoppers c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""


def food_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food revenue per menu category (as stored; NULL is its own group)."""
    w = Warehouse(spark, data_dir)
    t = rollup(w.food_orders, w.food_menu.select("food_id", "category"), "food_id",
               ["category"], units=None, money_precision=20)
    return t.select("category", "revenue")


FOOD_CATEGORY_REVENUE_SQL = """
SELECT m.category, sum(o.total_amount) AS revenue
FROM food_orders o JOIN food_menu m ON o.food_id = m.food_id
GROUP BY 1
"""


def status_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food revenue per order status exactly as stored."""
    return (Warehouse(spark, data_dir).food_orders.groupBy("status")
            .agg(F.sum("total_amount").alias("revenue")))


STATUS_REVENUE_SQL = "SELECT status, sum(total_amount) AS revenue FROM food_orders GROUP BY 1"


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per customer with full name; customers without orders are absent."""
    w = Warehouse(spark, data_dir)
    per_id = (w.food_orders.filter(F.col("customer_id").isNotNull())
                           .groupBy("customer_id").agg(F.count("order_id").alias("_n")))
    joined = per_id.join(w.shoppers.select(*_NAME_GROUP), "customer_id")
    return (joined.groupBy(*_NAME_GROUP).agg(F.sum("_n").cast("bigint").alias("order_count"))
                  .select("customer_id", full_name().alias("customer_name"), "order_count")
                  .orderBy("customer_id"))


ORDERS_PER_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       count(o.order_id) AS order_count
FROM food_orders o JOIN shoppers c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""


def orders_since(spark: SparkSession, data_dir: str,
                 since: dt.datetime = dt.datetime(2026, 7, 13)) -> DataFrame:
    """Food orders placed at or after ``since`` with the customer's name.

    The bound is compared against the bare column as a typed literal so the
    filter reaches the Parquet scan.
    """
    w = Warehouse(spark, data_dir)
    orders = w.food_orders.filter(F.col("order_date") >= ntz_literal(since))
    cust = w.shoppers.select("customer_id", full_name().alias("customer_name"))
    return (split_join(orders, cust, "customer_id")
                  .select("order_id", "customer_name", "order_date", "status", "total_amount")
                  .orderBy("order_date"))


ORDERS_SINCE_SQL = """
SELECT o.order_id, c.first_name || ' ' || c.last_name AS customer_name, o.order_date,
       o.status, o.total_amount
FROM food_orders o JOIN shoppers c ON o.customer_id = c.customer_id
WHERE o.order_date >= TIMESTAMP '2026-07-13 00:00:00'
"""


def delivered_orders(spark: SparkSession, data_dir: str, status: str = "Delivered") -> DataFrame:
    """Every food order whose status equals ``status`` exactly."""
    return Warehouse(spark, data_dir).food_orders.filter(F.col("status") == F.lit(status))


DELIVERED_ORDERS_SQL = "SELECT * FROM food_orders WHERE status = 'Delivered'"


def _spend_order():
    return [F.col("total_spent").desc_nulls_last()] + [F.col(c).asc_nulls_last()
                                                       for c in _NAME_GROUP]


def food_highest_spending_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single food customer who spent the most (ties: id, first, last name)."""
    t = _spend_by_customer(Warehouse(spark, data_dir))
    return top_k(t, 1, _spend_order()).select("customer_id", "customer_name", "total_spent")


FOOD_HIGHEST_SPENDING_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       sum(o.total_amount) AS total_spent
FROM food_orders o JOIN shoppers c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY total_spent DESC NULLS LAST, c.customer_id ASC NULLS LAST,
         c.first_name ASC NULLS LAST, c.last_name ASC NULLS LAST
LIMIT 1
"""


def food_top_customers(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k food customers who spent the most, by name."""
    t = _spend_by_customer(Warehouse(spark, data_dir))
    return top_k(t, k, _spend_order()).select("customer_name", "total_spent")


FOOD_TOP_CUSTOMERS_SQL = """
SELECT c.first_name || ' ' || c.last_name AS customer_name, sum(o.total_amount) AS total_spent
FROM food_orders o JOIN shoppers c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY total_spent DESC NULLS LAST, c.customer_id ASC NULLS LAST,
         c.first_name ASC NULLS LAST, c.last_name ASC NULLS LAST
LIMIT 3
"""
