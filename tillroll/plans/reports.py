"""The star-schema report catalogue over the sales history.

Every report reads the sales history (``sale_records``) and at most one or
two dimensions.  Revenue is always the sum of the stored line amounts and
units the sum of quantities; NULLs are skipped and a sum over no value is
NULL.  Joins are inner: sales with a NULL or unknown key drop out, and a key
stored on k dimension rows counts its sales once under each row.

Reports aggregate the fact by its foreign key before joining (see
``operators.rollup``), so the hot walk-in customer or a best-selling product
never concentrates rows in one join task.  Each job function takes
``(spark, data_dir)`` and returns a lazy DataFrame; the ``*_SQL`` constants
state the same results in plain SQL over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import date_key, full_name, month_start
from ..operators.joins import key_shares, split_join
from ..operators.ordering import first_per_group, prefix_sum, rank_desc, top_k
from ..operators.rollup import rollup_totals
from ..sources.tables import Warehouse


# ---------------------------------------------------------------- dimensions

def customer_dim(shoppers: DataFrame) -> DataFrame:
    """Customer attributes used by the reports, with the derived full name."""
    return shoppers.select("customer_id", full_name().alias("customer_name"),
                           "city", "state", "membership")


def product_dim(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category", "brand",
                           F.col("price").alias("unit_price"))


def branch_dim(branches: DataFrame) -> DataFrame:
    return branches.select("branch_id", "branch_name", "city", "state", "region",
                           "manager_name")


def calendar_dim(calendar: DataFrame) -> DataFrame:
    """Calendar rows keyed by the date a sale carries."""
    return calendar.select(F.col("date").alias("sale_date"), "date_id", "day", "day_name",
                           "week_no", "month", "quarter", "year", "is_weekend")


# ------------------------------------------------------------ reusable cores

def customer_totals(w: Warehouse, by: list[str], **kw) -> DataFrame:
    return rollup_totals(w.key_totals("customer_id"), customer_dim(w.shoppers), "customer_id",
                         by, **kw)


def product_totals(w: Warehouse, by: list[str], **kw) -> DataFrame:
    return rollup_totals(w.key_totals("product_id"), product_dim(w.products), "product_id",
                         by, **kw)


def branch_totals(w: Warehouse, by: list[str], **kw) -> DataFrame:
    return rollup_totals(w.key_totals("branch_id"), branch_dim(w.branches), "branch_id",
                         by, **kw)


def calendar_totals(w: Warehouse, by: list[str]) -> DataFrame:
    return rollup_totals(w.key_totals("sale_date"), calendar_dim(w.calendar), "sale_date", by)


def _wh(spark: SparkSession, data_dir: str, w: Warehouse | None) -> Warehouse:
    return w if w is not None else Warehouse(spark, data_dir)


def _desc(c: str):
    return F.col(c).desc_nulls_last()


def _asc(c: str):
    return F.col(c).asc_nulls_last()


# ------------------------------------------------------------------- totals

def total_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Overall revenue and units of the whole sales history."""
    return _wh(spark, data_dir, w).sales.agg(
        F.sum("total_amount").alias("total_revenue"),
        F.sum("quantity").alias("total_units"))


TOTAL_REVENUE_SQL = """
SELECT sum(total_amount) AS total_revenue, sum(quantity) AS total_units FROM sale_records
"""


def customer_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Revenue and units per customer, with name and membership."""
    t = customer_totals(_wh(spark, data_dir, w),
                        ["customer_id", "customer_name", "membership"])
    return t.select("customer_id", "customer_name", "membership", "units", "revenue")


CUSTOMER_REVENUE_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.membership,
       sum(s.quantity) AS units, sum(s.total_amount) AS revenue
FROM sale_records s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY 1, 2, 3
"""


def product_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Revenue and units per product, with name, category and brand."""
    t = product_totals(_wh(spark, data_dir, w),
                       ["product_id", "product_name", "category", "brand"])
    return t.select("product_id", "product_name", "category", "brand", "units", "revenue")


PRODUCT_REVENUE_SQL = """
SELECT p.product_id, p.product_name, p.category, p.brand,
       sum(s.quantity) AS units, sum(s.total_amount) AS revenue
FROM sale_records s JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2, 3, 4
"""


def branch_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Revenue and units per branch, with name, city and state."""
    t = branch_totals(_wh(spark, data_dir, w), ["branch_id", "branch_name", "city", "state"])
    return t.select("branch_id", "branch_name", "city", "state", "units", "revenue")


BRANCH_REVENUE_SQL = """
SELECT b.branch_id, b.branch_name, b.city, b.state,
       sum(s.quantity) AS units, sum(s.total_amount) AS revenue
FROM sale_records s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY 1, 2, 3, 4
"""


def category_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Per category: distinct products sold, units and revenue."""
    t = product_totals(_wh(spark, data_dir, w), ["category"], distinct_keys="products_sold")
    return t.select("category", F.col("products_sold").cast("bigint"), "units", "revenue")


CATEGORY_REVENUE_SQL = """
SELECT p.category, count(DISTINCT s.product_id) AS products_sold,
       sum(s.quantity) AS units, sum(s.total_amount) AS revenue
FROM sale_records s JOIN products p ON s.product_id = p.product_id
GROUP BY 1
"""


def state_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Per branch state: branches with sales, units and revenue."""
    t = branch_totals(_wh(spark, data_dir, w), ["state"], distinct_keys="branch_count")
    return t.select("state", F.col("branch_count").cast("bigint"), "units", "revenue")


STATE_REVENUE_SQL = """
SELECT b.state, count(DISTINCT s.branch_id) AS branch_count,
       sum(s.quantity) AS units, sum(s.total_amount) AS revenue
FROM sale_records s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY 1
"""


def regional_sales(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Per sales region: branches with sales, units sold and revenue."""
    t = branch_totals(_wh(spark, data_dir, w), ["region"], distinct_keys="branch_count")
    return t.select("region", F.col("branch_count").cast("bigint"), "units", "revenue")


REGIONAL_SALES_SQL = """
SELECT b.region, count(DISTINCT s.branch_id) AS branch_count,
       sum(s.quantity) AS units, sum(s.total_amount) AS revenue
FROM sale_records s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY 1
"""


# --------------------------------------------------------------------- time

def monthly_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Revenue per calendar month of the sale date, in date order."""
    sales = _wh(spark, data_dir, w).sales
    return (sales.groupBy(month_start("sale_date").alias("month_start"))
                 .agg(F.sum("total_amount").alias("revenue"))
                 .orderBy(F.col("month_start").asc_nulls_last()))


MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, sum(total_amount) AS revenue
FROM sale_records GROUP BY 1
"""


def _month_number(name: str):
    return F.month(F.to_date(F.concat(F.lit("2000 "), F.col(name), F.lit(" 1")), "yyyy MMMM d"))


def monthly_revenue_calendar(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Revenue and units per year and month through the date dimension."""
    t = calendar_totals(_wh(spark, data_dir, w), ["year", "month"])
    return (t.select("year", "month", "units", "revenue")
             .orderBy(_asc("year"), _month_number("month").asc_nulls_last(), _asc("month")))


MONTHLY_REVENUE_CALENDAR_SQL = """
SELECT d.year, d.month, sum(s.quantity) AS units, sum(s.total_amount) AS revenue
FROM sale_records s JOIN calendar_days d ON s.sale_date = d.date
GROUP BY 1, 2
"""


def quarterly_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Revenue and units per year and quarter through the date dimension."""
    t = calendar_totals(_wh(spark, data_dir, w), ["year", "quarter"])
    return t.select("year", "quarter", "units", "revenue").orderBy(_asc("year"), _asc("quarter"))


QUARTERLY_REVENUE_SQL = """
SELECT d.year, d.quarter, sum(s.quantity) AS units, sum(s.total_amount) AS revenue
FROM sale_records s JOIN calendar_days d ON s.sale_date = d.date
GROUP BY 1, 2
"""


def daily_sales_trend(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Per sale date with its day name and weekend flag: transactions, units, revenue."""
    t = calendar_totals(_wh(spark, data_dir, w), ["sale_date", "day_name", "is_weekend"])
    return (t.select(F.col("sale_date").alias("date"), "day_name", "is_weekend",
                     F.col("rows").alias("transactions"), "units", "revenue")
             .orderBy("date"))


DAILY_SALES_TREND_SQL = """
SELECT d.date, d.day_name, d.is_weekend, count(*) AS transactions,
       sum(s.quantity) AS units, sum(s.total_amount) AS revenue
FROM sale_records s JOIN calendar_days d ON s.sale_date = d.date
GROUP BY 1, 2, 3
"""


def weekly_sales_trend(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Per ISO year and week of the sale date: transactions, units, revenue.

    A week belongs to the year that holds its Thursday, so a week over New Year
    is one row.
    """
    w = _wh(spark, data_dir, w)
    thursday = F.date_add("date", 3 - F.weekday("date"))
    weeks = w.calendar.select(F.col("date").alias("sale_date"), F.year(thursday).cast("bigint").alias("year"),
                              "week_no").distinct()
    t = rollup_totals(w.key_totals("sale_date"), weeks, "sale_date", ["year", "week_no"])
    return (t.select("year", "week_no", F.col("rows").alias("transactions"), "units", "revenue")
             .orderBy(_asc("year"), _asc("week_no")))


WEEKLY_SALES_TREND_SQL = """
SELECT isoyear(d.date) AS year, d.week_no, count(*) AS transactions, sum(s.quantity) AS units,
       sum(s.total_amount) AS revenue
FROM sale_records s JOIN calendar_days d ON s.sale_date = d.date
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- top lists

def highest_spending_customer(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """The single customer with the highest revenue (ties: smallest id, then name)."""
    t = customer_totals(_wh(spark, data_dir, w), ["customer_id", "customer_name"])
    return top_k(t.select("customer_id", "customer_name", "revenue"), 1,
                 [_desc("revenue"), _asc("customer_id"), _asc("customer_name")])


HIGHEST_SPENDING_CUSTOMER_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       sum(s.total_amount) AS revenue
FROM sale_records s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST
LIMIT 1
"""


def highest_spending_name(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """The single customer name with the highest revenue, namesakes pooled."""
    t = customer_totals(_wh(spark, data_dir, w), ["customer_name"])
    return top_k(t.select("customer_name", "revenue"), 1,
                 [_desc("revenue"), _asc("customer_name")])


HIGHEST_SPENDING_NAME_SQL = """
SELECT c.first_name || ' ' || c.last_name AS customer_name, sum(s.total_amount) AS revenue
FROM sale_records s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY 1
ORDER BY revenue DESC NULLS LAST, customer_name ASC NULLS LAST
LIMIT 1
"""


def highest_revenue_branch(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """The single branch with the highest revenue (ties: smallest id, then name)."""
    t = branch_totals(_wh(spark, data_dir, w), ["branch_id", "branch_name"])
    return top_k(t.select("branch_id", "branch_name", "revenue"), 1,
                 [_desc("revenue"), _asc("branch_id"), _asc("branch_name")])


HIGHEST_REVENUE_BRANCH_SQL = """
SELECT b.branch_id, b.branch_name, sum(s.total_amount) AS revenue
FROM sale_records s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY 1, 2
ORDER BY revenue DESC NULLS LAST, branch_id ASC NULLS LAST, branch_name ASC NULLS LAST
LIMIT 1
"""


def top_customers(spark: SparkSession, data_dir: str, k: int = 10,
        w: Warehouse | None = None) -> DataFrame:
    """The k customers with the highest revenue, with name, city and membership."""
    by = ["customer_id", "customer_name", "city", "membership"]
    t = customer_totals(_wh(spark, data_dir, w), by)
    return top_k(t.select(*by, "revenue"), k, [_desc("revenue")] + [_asc(c) for c in by])


TOP_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.city, c.membership,
       sum(s.total_amount) AS revenue
FROM sale_records s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY 1, 2, 3, 4
ORDER BY revenue DESC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST,
         city ASC NULLS LAST, membership ASC NULLS LAST
LIMIT 10
"""


def top_products(spark: SparkSession, data_dir: str, k: int = 10,
        w: Warehouse | None = None) -> DataFrame:
    """The k products with the highest revenue, with name, category and units."""
    by = ["product_id", "product_name", "category"]
    t = product_totals(_wh(spark, data_dir, w), by)
    return top_k(t.select(*by, "units", "revenue"), k,
                 [_desc("revenue")] + [_asc(c) for c in by])


TOP_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.category, sum(s.quantity) AS units,
       sum(s.total_amount) AS revenue
FROM sale_records s JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2, 3
ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
         category ASC NULLS LAST
LIMIT 10
"""


def top_branches(spark: SparkSession, data_dir: str, k: int = 10,
        w: Warehouse | None = None) -> DataFrame:
    """The k branches with the highest revenue, with name, city, state and manager."""
    by = ["branch_id", "branch_name", "city", "state", "manager_name"]
    t = branch_totals(_wh(spark, data_dir, w), by)
    return top_k(t.select(*by, "revenue"), k, [_desc("revenue")] + [_asc(c) for c in by])


TOP_BRANCHES_SQL = """
SELECT b.branch_id, b.branch_name, b.city, b.state, b.manager_name,
       sum(s.total_amount) AS revenue
FROM sale_records s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY 1, 2, 3, 4, 5
ORDER BY revenue DESC NULLS LAST, branch_id ASC NULLS LAST, branch_name ASC NULLS LAST,
         city ASC NULLS LAST, state ASC NULLS LAST, manager_name ASC NULLS LAST
LIMIT 10
"""


# ------------------------------------------------------------------ rankings

def customer_ranking(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Every customer ranked by revenue; ties share a rank and leave a gap."""
    t = customer_totals(_wh(spark, data_dir, w), ["customer_id", "customer_name"])
    return rank_desc(t.select("customer_id", "customer_name", "revenue"), "revenue",
                     "revenue_rank")


CUSTOMER_RANKING_SQL = """
SELECT customer_id, customer_name, revenue,
       rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank
FROM (SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
             sum(s.total_amount) AS revenue
      FROM sale_records s JOIN shoppers c ON s.customer_id = c.customer_id
      GROUP BY 1, 2)
"""


def branch_ranking(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Every branch ranked by revenue; ties share a rank and leave a gap."""
    t = branch_totals(_wh(spark, data_dir, w), ["branch_id", "branch_name"])
    return rank_desc(t.select("branch_id", "branch_name", "revenue"), "revenue", "revenue_rank")


BRANCH_RANKING_SQL = """
SELECT branch_id, branch_name, revenue,
       rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank
FROM (SELECT b.branch_id, b.branch_name, sum(s.total_amount) AS revenue
      FROM sale_records s JOIN branches b ON s.branch_id = b.branch_id
      GROUP BY 1, 2)
"""


def top_product_per_category(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """The best-selling product name in each category (names pooled across ids)."""
    t = product_totals(_wh(spark, data_dir, w), ["category", "product_name"])
    best = first_per_group(t.select("category", "product_name", "revenue"), ["category"],
                           [_desc("revenue"), _asc("product_name")])
    return best


TOP_PRODUCT_PER_CATEGORY_SQL = """
SELECT category, product_name, revenue FROM (
  SELECT category, product_name, revenue,
         row_number() OVER (PARTITION BY category
                            ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS rn
  FROM (SELECT p.category, p.product_name, sum(s.total_amount) AS revenue
        FROM sale_records s JOIN products p ON s.product_id = p.product_id
        GROUP BY 1, 2))
WHERE rn = 1
"""


# ------------------------------------------------------------ row-level views

def running_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Cumulative revenue over the whole history in (sale_date, sale_id) order.

    Rows tied on both keys share one value; the total stays NULL until the
    first non-null amount.  Computed with range buckets, never one partition.
    """
    sales = _wh(spark, data_dir, w).sales.select("sale_id", "sale_date", "total_amount")
    order = [F.col("sale_date").asc_nulls_last(), F.col("sale_id").asc_nulls_last()]
    out = prefix_sum(sales, order, "total_amount", "running_total")
    return out.select("sale_id", "sale_date", "total_amount",
                      F.col("running_total").cast("decimal(22,2)"))


RUNNING_REVENUE_SQL = """
SELECT sale_id, sale_date, total_amount,
       sum(total_amount) OVER (ORDER BY sale_date ASC NULLS LAST, sale_id ASC
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM sale_records
"""


def sale_vs_average(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Each sale beside the overall mean sale amount.

    The mean is one scalar (sum and count of non-null amounts, reduced with
    partial aggregation); only those two numbers reach the Spark driver.
    """
    sales = _wh(spark, data_dir, w).sales
    total, n = sales.agg(F.sum("total_amount"), F.count("total_amount")).first()
    mean = float(total) / n if n else None
    return sales.select("sale_id", "sale_date", "total_amount",
                        F.lit(mean).cast("double").alias("avg_sale"))


SALE_VS_AVERAGE_SQL = """
SELECT sale_id, sale_date, total_amount,
       (sum(total_amount) OVER ())::DOUBLE / count(total_amount) OVER () AS avg_sale
FROM sale_records
"""


def customers_above_average(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Customers whose revenue exceeds the mean revenue of buying customers.

    The comparison ``revenue * n > sum`` is exact decimal arithmetic, so no
    rounding of the mean can move a customer across the line.
    """
    t = customer_totals(_wh(spark, data_dir, w), ["customer_id", "customer_name"])
    t = t.select("customer_id", "customer_name", "revenue")
    total, n = t.agg(F.sum("revenue"), F.count("revenue")).first()
    if not n:
        return t.limit(0)
    return t.filter(F.col("revenue") * F.lit(n).cast("decimal(20,0)")
                    > F.lit(total).cast("decimal(38,2)"))


CUSTOMERS_ABOVE_AVERAGE_SQL = """
WITH g AS (
  SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
         sum(s.total_amount) AS revenue
  FROM sale_records s JOIN shoppers c ON s.customer_id = c.customer_id
  GROUP BY 1, 2)
SELECT * FROM g
WHERE revenue * (SELECT count(revenue) FROM g) > (SELECT sum(revenue) FROM g)
"""


# --------------------------------------------------------------- dashboards

def membership_purchase_trend(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Per membership tier: customers, transactions, units, mean sale, revenue."""
    w = _wh(spark, data_dir, w)
    t = customer_totals(w, ["membership"], distinct_keys="total_customers")
    return t.select(
        "membership", F.col("total_customers").cast("bigint"),
        F.col("rows").alias("total_transactions"), F.col("units").alias("total_units"),
        F.when(F.col("amounts") > 0,
               F.col("revenue").cast("double") / F.col("amounts")).alias("avg_transaction"),
        F.col("revenue").alias("total_revenue"))


MEMBERSHIP_PURCHASE_TREND_SQL = """
SELECT c.membership, count(DISTINCT s.customer_id) AS total_customers,
       count(*) AS total_transactions, sum(s.quantity) AS total_units,
       sum(s.total_amount)::DOUBLE / count(s.total_amount) AS avg_transaction,
       sum(s.total_amount) AS total_revenue
FROM sale_records s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY 1
"""


def product_dashboard(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Units and revenue per category, brand, product name and unit price."""
    by = ["category", "brand", "product_name", "unit_price"]
    t = product_totals(_wh(spark, data_dir, w), by)
    return t.select(*by, "units", "revenue")


PRODUCT_DASHBOARD_SQL = """
SELECT p.category, p.brand, p.product_name, p.price AS unit_price,
       sum(s.quantity) AS units, sum(s.total_amount) AS revenue
FROM sale_records s JOIN products p ON s.product_id = p.product_id
GROUP BY 1, 2, 3, 4
"""


def branch_dashboard(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Invoices, items sold and revenue per region, state, city, branch and manager.

    Invoices are distinct sale ids, which per-key totals cannot carry, so the
    fact joins the branch table directly and the distinct count runs as a
    two-step partial aggregation.  Meanwhile two numbers stand for the five texts
    of a place, which keeps the rows of that aggregation small.
    """
    w = _wh(spark, data_dir, w)
    by = ["region", "state", "city", "branch_name", "manager_name"]
    sales = w.sales.select("sale_id", "branch_id", "quantity", "total_amount")
    # Of the places that share a branch_id each is the n-th, so a place's first (branch_id, n) is its own.
    nth = F.dense_rank().over(Window.partitionBy("branch_id").orderBy(*by))
    first = F.min(F.struct("branch_id", "_n")).over(Window.partitionBy(*by))
    places = (branch_dim(w.branches).where("branch_id is not null").select("branch_id", *by, nth.alias("_n"))
              .withColumn("_first", first)
              .select("branch_id", *by, F.col("_first.branch_id").alias("_place"), F.col("_first._n").alias("_nth")))
    totals = (sales.join(places.select("branch_id", "_place", "_nth"), "branch_id").groupBy("_place", "_nth").agg(
        F.count_distinct("sale_id").cast("bigint").alias("total_invoices"),
        F.sum("quantity").alias("items_sold"),
        F.sum("total_amount").alias("revenue")))
    return (totals.join(places.select("_place", "_nth", *by).distinct(), ["_place", "_nth"])
            .select(*by, "total_invoices", "items_sold", "revenue"))


BRANCH_DASHBOARD_SQL = """
SELECT b.region, b.state, b.city, b.branch_name, b.manager_name,
       count(DISTINCT s.sale_id) AS total_invoices, sum(s.quantity) AS items_sold,
       sum(s.total_amount) AS revenue
FROM sale_records s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY 1, 2, 3, 4, 5
"""


def purchase_frequency(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Purchases per customer, customers without any included (count 0)."""
    w = _wh(spark, data_dir, w)
    per_id = (w.sales.filter(F.col("customer_id").isNotNull())
                     .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")))
    cust = w.shoppers.select("customer_id", full_name().alias("customer_name"))
    return (cust.join(per_id, "customer_id", "left")
                .groupBy("customer_id", "customer_name")
                .agg(F.sum(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint")
                     .alias("purchase_count")))


PURCHASE_FREQUENCY_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       count(s.customer_id) AS purchase_count
FROM shoppers c LEFT JOIN sale_records s ON s.customer_id = c.customer_id
GROUP BY 1, 2
"""


# ----------------------------------------------------------------- views

def view_top_customers(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Named view ``top_customers``: total spent of every customer.

    The view holds all customers; readers apply their own top-three.
    """
    t = customer_totals(_wh(spark, data_dir, w), ["customer_id", "customer_name"])
    view = t.select("customer_id", "customer_name", F.col("revenue").alias("total_spent"))
    view.createOrReplaceTempView("top_customers")
    return spark.table("top_customers")


VIEW_TOP_CUSTOMERS_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       sum(s.total_amount) AS total_spent
FROM sale_records s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY 1, 2
"""


def view_customer_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Named view ``customer_revenue``: id, name, membership and revenue."""
    t = customer_totals(_wh(spark, data_dir, w),
                        ["customer_id", "customer_name", "membership"])
    t.select("customer_id", "customer_name", "membership", "revenue") \
        .createOrReplaceTempView("customer_revenue")
    return spark.table("customer_revenue")


VIEW_CUSTOMER_REVENUE_SQL = """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.membership,
       sum(s.total_amount) AS revenue
FROM sale_records s JOIN shoppers c ON s.customer_id = c.customer_id
GROUP BY 1, 2, 3
"""


def view_branch_revenue(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Named view ``branch_revenue``: id, name, state and revenue."""
    t = branch_totals(_wh(spark, data_dir, w), ["branch_id", "branch_name", "state"])
    t.select("branch_id", "branch_name", "state", "revenue") \
        .createOrReplaceTempView("branch_revenue")
    return spark.table("branch_revenue")


VIEW_BRANCH_REVENUE_SQL = """
SELECT b.branch_id, b.branch_name, b.state, sum(s.total_amount) AS revenue
FROM sale_records s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY 1, 2, 3
"""


def sales_report_rows(w: Warehouse) -> DataFrame:
    """Each sale with customer name, product, category and branch (inner joins).

    Products and branches are fixed-size tables that Spark broadcasts; the
    customer master grows with the business, so its join splits off hot
    customers (see ``operators.joins``).
    """
    sales = w.sales.select("sale_id", "customer_id", "product_id", "branch_id", "quantity",
                           "sale_date", "total_amount")
    cust = w.shoppers.select("customer_id", full_name().alias("customer_name"))
    prod = w.products.select("product_id", "product_name", "category")
    branch = w.branches.select("branch_id", "branch_name")
    # Hot customers are found from the fact's key column alone, not the joined rows.
    hot = key_shares(sales, "customer_id")
    joined = split_join(sales.join(prod, "product_id").join(branch, "branch_id"), cust,
                        "customer_id", hot=hot)
    return joined.select("sale_id", "customer_name", "product_name", "category", "branch_name",
                         "quantity", "sale_date", "total_amount")


def view_sales_report(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """Named view ``sales_report``: the wide row of every sale."""
    sales_report_rows(_wh(spark, data_dir, w)).createOrReplaceTempView("sales_report")
    return spark.table("sales_report")


VIEW_SALES_REPORT_SQL = """
SELECT s.sale_id, c.first_name || ' ' || c.last_name AS customer_name, p.product_name,
       p.category, b.branch_name, s.quantity, s.sale_date, s.total_amount
FROM sale_records s
JOIN shoppers c ON s.customer_id = c.customer_id
JOIN products p ON s.product_id = p.product_id
JOIN branches b ON s.branch_id = b.branch_id
"""


# ---------------------------------------------------------------- the model

def date_dimension_between(spark: SparkSession, first, last) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive (columns expressions)."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("date"))
    return calendar_columns(days)


def calendar_columns(days: DataFrame) -> DataFrame:
    """Calendar attributes of a ``date`` column (English names, ISO weeks)."""
    d = F.col("date")
    return days.select(
        date_key(d).alias("date_id"), d.alias("date"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("bigint").alias("week_no"),
        F.date_format(d, "MMMM").alias("month"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.year(d).cast("bigint").alias("year"),
        F.when(F.dayofweek(d).isin(1, 7), F.lit("Yes")).otherwise(F.lit("No")).alias("is_weekend"))


def date_dimension(spark: SparkSession, data_dir: str,
        w: Warehouse | None = None) -> DataFrame:
    """The date dimension covering every day between the first and last sale date.

    The range is generated by ``spark.range`` over day offsets, so the rows
    are produced in parallel partitions rather than built on the Spark driver.
    """
    sales = _wh(spark, data_dir, w).sales
    lo, hi = sales.agg(F.min("sale_date"), F.max("sale_date")).first()
    if lo is None:
        return date_dimension_between(spark, "2000-01-01", "2000-01-01").limit(0)
    n_days = (hi - lo).days + 1
    parts = max(1, min(n_days // 4096 + 1, 64))
    days = spark.range(0, n_days, 1, parts).select(
        F.date_add(F.lit(lo), F.col("id").cast("int")).alias("date"))
    return calendar_columns(days)


DATE_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id, CAST(d AS DATE) AS date,
       CAST(day(d) AS BIGINT) AS day, dayname(d) AS day_name,
       CAST(weekofyear(d) AS BIGINT) AS week_no, monthname(d) AS month,
       'Q' || CAST(quarter(d) AS VARCHAR) AS quarter, CAST(year(d) AS BIGINT) AS year,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'Yes' ELSE 'No' END AS is_weekend
FROM (SELECT unnest(generate_series(min(sale_date)::TIMESTAMP, max(sale_date)::TIMESTAMP,
                                    INTERVAL 1 DAY)) AS d
      FROM sale_records)
"""


def star_fact(sales: DataFrame) -> DataFrame:
    """The sales fact: one row per sale record, with the yyyyMMdd date key."""
    return sales.select("sale_id", "customer_id", "product_id", "branch_id",
                        date_key("sale_date").alias("date_id"), "quantity", "total_amount")


STAR_FACT_SQL = """
SELECT sale_id, customer_id, product_id, branch_id,
       CAST(strftime(sale_date, '%Y%m%d') AS BIGINT) AS date_id, quantity, total_amount
FROM sale_records
"""
