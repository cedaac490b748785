"""Building the star model and running the nightly report catalogue.

``build_star_fact`` writes the four dimensions and the sales fact (one row
per sale record, keyed by yyyyMMdd date) as Parquet tables and audits the
declared keys on what was written.  ``retail_report_suite`` runs the report
catalogue as one job: the fact is reduced once per foreign key (customer,
product, branch, sale date), those per-key totals are written, and
most reports are answered from them instead of from the fact.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import Warehouse
from . import reports
from .quality import STAR_FOREIGN_KEYS, STAR_PRIMARY_KEYS, audit_keys


CUSTOMER_COLUMNS = ["first_name", "last_name", "email", "phone", "address", "city", "state",
                    "membership"]


def current_customers(shoppers: DataFrame) -> DataFrame:
    """One row per customer id: the customer master row with the latest updated_at.

    Rows sharing the latest time are ordered by their other columns, so the
    pick is deterministic; exact repeats collapse to one row.  Runs as a
    partial aggregation, so a customer with many versions never gathers them
    in one task.
    """
    from ..operators.merge import latest_by_key
    return latest_by_key(shoppers, "customer_id", ["updated_at"] + CUSTOMER_COLUMNS,
                         []).select("customer_id", *CUSTOMER_COLUMNS, "updated_at")


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current customer dimension: the latest master row per customer id."""
    return current_customers(Warehouse(spark, data_dir).shoppers)


LATEST_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, email, phone, address, city, state, membership,
       updated_at
FROM shoppers
QUALIFY row_number() OVER (PARTITION BY customer_id
  ORDER BY updated_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
           email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST,
           city DESC NULLS LAST, state DESC NULLS LAST, membership DESC NULLS LAST) = 1
"""


def write_star(w: Warehouse, folder: str) -> dict[str, DataFrame]:
    """Write the dimensions and the fact under ``folder``; return the written tables."""
    spark = w.spark
    tables = {
        "dim_customer": w.shoppers,
        "dim_product": w.products,
        "dim_branch": w.branches,
        "dim_date": w.calendar,
        "fact_sales": reports.star_fact(w.sales),
    }
    written = {}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        written[name] = spark.read.parquet(f"{folder}/{name}")
    return written


def audit_star(star: dict[str, DataFrame]) -> DataFrame:
    """The key audit over a written star model."""
    return audit_keys(star, fact="fact_sales", primary=STAR_PRIMARY_KEYS,
                      foreign=STAR_FOREIGN_KEYS)


def build_star_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star model, audit its keys, and return the written fact."""
    folder = new_work_dir(spark, "star")
    star = write_star(Warehouse(spark, data_dir), folder)
    audit_star(star).write.mode("overwrite").parquet(f"{folder}/key_audit")
    return star["fact_sales"]


# The report catalogue run by the nightly job, by output table name.
NIGHTLY_REPORTS = [
    "total_revenue", "customer_revenue", "product_revenue", "branch_revenue",
    "category_revenue", "state_revenue", "regional_sales", "monthly_revenue",
    "monthly_revenue_calendar", "quarterly_revenue", "weekly_sales_trend", "daily_sales_trend",
    "highest_spending_customer", "highest_spending_name", "highest_revenue_branch",
    "top_customers", "top_products", "top_branches", "customer_ranking", "branch_ranking",
    "top_product_per_category", "membership_purchase_trend", "product_dashboard",
    "branch_dashboard", "purchase_frequency", "customers_above_average",
]


def retail_report_suite(spark: SparkSession, data_dir: str, parallel: int = 8) -> DataFrame:
    """Run the report catalogue as one nightly job and write each result.

    The per-key totals are written first; the reports are then independent
    small jobs, submitted ``parallel`` at a time so they overlap on the
    cluster instead of queueing.  Returns one row per report: its name and
    the number of rows written.
    """
    folder = new_work_dir(spark, "nightly-reports")
    w = Warehouse(spark, data_dir).store_key_totals(
        ["customer_id", "product_id", "branch_id", "sale_date"], f"{folder}/_key_totals")

    def run(name: str) -> str:
        getattr(reports, name)(spark, data_dir, w=w).write.mode("overwrite") \
            .parquet(f"{folder}/{name}")
        return name

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        done = list(pool.map(run, NIGHTLY_REPORTS))
    written = [spark.read.parquet(f"{folder}/{name}")
               .agg(F.count(F.lit(1)).alias("rows_written"))
               .select(F.lit(name).alias("report"), "rows_written") for name in done]
    return reduce(DataFrame.unionByName, written)
