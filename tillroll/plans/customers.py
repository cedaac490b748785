"""Customers over time: updates from landed files, past states beside sales, and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import split_join
from ..operators.merge import latest_by_key
from ..session import new_work_dir
from ..sources.tables import SALE_COLUMNS, Warehouse
from ..sources.versions import VersionedTable
from .loading import load_customer_files

DETAILS = ["first_name", "last_name", "email", "phone", "address"]
FILE_ORDER = ["source_modified_at", "source_file", "source_line"]
STATE = ["membership", "state", "city"]


def merged_customers(shoppers: DataFrame, records: DataFrame) -> DataFrame:
    """All rows that the customer master holds for the customers of ``records`` after a merge.

    Of each customer's records the last one wins.  It sets the details and the
    time of all the customer's rows but those updated later; a customer that the
    master lacks is added once.  Records without a customer_id are left out.
    """
    newest = latest_by_key(records, "customer_id", FILE_ORDER, DETAILS).select(
        "customer_id", *[F.col(c).alias(f"new_{c}") for c in DETAILS],
        F.col("source_modified_at").cast(shoppers.schema["updated_at"].dataType).alias("landed_at"))
    known = shoppers.join(newest, "customer_id")
    applies = F.col("updated_at").isNull() | (F.col("updated_at") <= F.col("landed_at"))
    updated = known.withColumns(
        {c: F.when(applies, F.col(f"new_{c}")).otherwise(F.col(c)) for c in DETAILS}
        | {"updated_at": F.when(applies, F.col("landed_at")).otherwise(F.col("updated_at"))})
    added = (newest.join(shoppers.select("customer_id"), "customer_id", "left_anti")
             .withColumnsRenamed({f"new_{c}": c for c in DETAILS} | {"landed_at": "updated_at"}))
    return updated.select(*shoppers.columns).unionByName(added.select("customer_id", *DETAILS, "updated_at"),
                                                         allowMissingColumns=True)


def merge_customer_files(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bring the customer master up to date from landed customer files; return its new version.

    Calls given the same ``work_dir`` continue the same customer table.
    """
    work = work_dir or new_work_dir(spark, "customer-merge")
    records = load_customer_files(spark, data_dir, f"{work}/load")
    keyless = records.where("customer_id is null")
    keyless.write.mode("overwrite").parquet(f"{work}/without_customer_id")
    table = VersionedTable(spark, f"{work}/customers", base=Warehouse(spark, data_dir).shoppers)
    return table.read(table.merge(merged_customers(table.read(), records), "customer_id"))


_CUSTOMER_RECORDS = """
WITH w AS (SELECT * FROM ({records}) WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_modified_at DESC,
                                      source_file DESC, source_line DESC) = 1)
SELECT s.* REPLACE (
    CASE WHEN x THEN w.first_name ELSE s.first_name END AS first_name,
    CASE WHEN x THEN w.last_name ELSE s.last_name END AS last_name,
    CASE WHEN x THEN w.email ELSE s.email END AS email,
    CASE WHEN x THEN w.phone ELSE s.phone END AS phone,
    CASE WHEN x THEN w.address ELSE s.address END AS address,
    CASE WHEN x THEN w.source_modified_at ELSE s.updated_at END AS updated_at)
FROM shoppers s LEFT JOIN w USING (customer_id),
     LATERAL (SELECT coalesce(s.updated_at <= w.source_modified_at, false) AS x)
UNION ALL
SELECT customer_id, first_name, last_name, email, phone, address, NULL, NULL, NULL, source_modified_at
FROM w WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)
"""


def merge_customer_files_sql() -> str:
    """The merged customer master in plain SQL."""
    from .loading import LOAD_CUSTOMER_FILES_SQL
    return _CUSTOMER_RECORDS.format(records=LOAD_CUSTOMER_FILES_SQL)


def customer_periods(shoppers: DataFrame) -> DataFrame:
    """Each state of a customer with the days for which it held: from_day to before to_day.

    Rows of one customer and time are one state, the greatest by membership,
    state and city.  The first state also covers all days before it, the last one
    all days to come and sales without a date (``is_last``).
    """
    states = (shoppers.groupBy("customer_id", "updated_at")
              .agg(F.max(F.struct(*STATE)).alias("s")).select("customer_id", "updated_at", "s.*"))
    history = Window.partitionBy("customer_id").orderBy("updated_at")
    day = F.to_date("updated_at")
    return states.select(
        "customer_id", *STATE, F.col("updated_at").alias("customer_updated_at"),
        F.when(F.lag("updated_at").over(history).isNotNull(), day).alias("from_day"),
        F.lead(day).over(history).alias("to_day"),
        F.lead("updated_at").over(history).isNull().alias("is_last"))


def sales_with_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale beside the city, state and membership that its customer had on that day.

    The periods of a customer cover every day once, so each sale keeps one row;
    sales of unknown customers have no period.  Sales of frequent customers are
    dealt over many tasks.  The dimension and the fact are written.
    """
    w = Warehouse(spark, data_dir)
    work = new_work_dir(spark, "customer-history")
    customer_periods(w.shoppers).write.parquet(f"{work}/dim_customer_history")
    periods = spark.read.parquet(f"{work}/dim_customer_history")
    on = F.col("sale_date")
    then = (F.coalesce(on >= F.col("from_day"), F.col("from_day").isNull())
            & F.coalesce(on < F.col("to_day"), F.col("to_day").isNull()))
    holds = F.when(on.isNull(), F.col("is_last")).otherwise(then)
    (split_join(w.sales.select(*SALE_COLUMNS), periods, "customer_id", "left")
     .where(F.col("is_last").isNull() | holds)
     .select(*SALE_COLUMNS, "city", "state", "membership", "customer_updated_at")
     .write.parquet(f"{work}/fact_sales"))
    return spark.read.parquet(f"{work}/fact_sales")


SALES_WITH_CUSTOMER_HISTORY_SQL = """
WITH s AS (SELECT customer_id, updated_at, city, state, membership FROM shoppers
           QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at
               ORDER BY membership DESC NULLS LAST, state DESC NULLS LAST, city DESC NULLS LAST) = 1),
r AS (SELECT row_number() OVER () AS row_no, * FROM sale_records)
SELECT r.sale_id, r.customer_id, r.product_id, r.branch_id, r.quantity, r.sale_date, r.total_amount,
       s.city, s.state, s.membership, s.updated_at AS customer_updated_at
FROM r LEFT JOIN s ON r.customer_id = s.customer_id
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY
    CASE WHEN sale_date IS NULL OR s.updated_at::DATE <= sale_date THEN 0 ELSE 1 END,
    CASE WHEN sale_date IS NULL OR s.updated_at::DATE <= sale_date THEN s.updated_at END DESC NULLS LAST,
    s.updated_at) = 1
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first bought in a month: how many buy in later months, and for how much.

    Sales are first summed up per customer and month, so that the rest works on
    one row for each month in which a customer buys.
    """
    monthly = (Warehouse(spark, data_dir).sales.where("customer_id is not null and sale_date is not null")
               .groupBy("customer_id", F.trunc("sale_date", "month").alias("month"))
               .agg(F.sum("total_amount").alias("spent")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "first_month").cast("bigint")
    cohorts = (monthly.withColumn("first_month", first).withColumn("months_since", since)
               .groupBy("first_month", "months_since")
               .agg(F.count("*").alias("active_customers"),
                    F.sum("spent").cast("decimal(22,2)").alias("revenue")))
    new = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("first_month"))
    return cohorts.select("first_month", "months_since", new.alias("new_customers"),
                          "active_customers", "revenue")


CUSTOMER_RETENTION_SQL = """
WITH s AS (SELECT customer_id, date_trunc('month', sale_date)::DATE AS month, total_amount,
                  date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS first_month
           FROM sale_records WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL)
SELECT first_month, date_diff('month', first_month, month) AS months_since,
       any_value(n) AS new_customers, count(DISTINCT customer_id) AS active_customers,
       sum(total_amount) AS revenue
FROM s JOIN (SELECT first_month, count(DISTINCT customer_id) AS n FROM s GROUP BY 1) USING (first_month)
GROUP BY 1, 2
"""
