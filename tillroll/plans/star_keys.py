"""A star model whose declared keys hold, with the offending sales set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import key_shares, split_join
from ..session import new_work_dir
from ..sources.tables import SALE_COLUMNS, Warehouse
from .star import audit_star, current_customers

FACT_COLUMNS = ["sale_id", "customer_id", "product_id", "branch_id", "date_id", "quantity",
                "total_amount"]


def check_sales(sales: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``sales`` with their date_id and ``reasons``, the names of the keys they violate."""
    row = F.struct(*SALE_COLUMNS)
    shared = (sales.groupBy("sale_id").agg(F.min(row).alias("first"), F.max(row).alias("last"))
              .where("first != last").select("sale_id", F.lit(True).alias("shared")))

    def known(dim: str, key: str) -> DataFrame:
        return star[dim].select(key, F.lit(True).alias(f"known_{key}"))

    hot = key_shares(sales, "customer_id")
    sales = split_join(sales.select(*SALE_COLUMNS).distinct(), shared, "sale_id", "left", hot={})
    sales = split_join(sales, known("dim_customer", "customer_id"), "customer_id", "left", hot=hot)
    days = star["dim_date"].select(F.col("date").alias("sale_date"), "date_id")
    sales = (sales.join(known("dim_product", "product_id"), "product_id", "left")
             .join(known("dim_branch", "branch_id"), "branch_id", "left")
             .join(days, "sale_date", "left"))
    faults = {"pk_sale": F.col("shared").isNotNull() | F.col("sale_id").isNull(),
              "fk_customer": F.col("known_customer_id").isNull(),
              "fk_product": F.col("known_product_id").isNull(),
              "fk_branch": F.col("known_branch_id").isNull(), "fk_date": F.col("date_id").isNull()}
    reasons = F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in faults.items()]))
    return sales.select(*SALE_COLUMNS, "date_id", reasons.alias("reasons"))


def write_star(sales: DataFrame, shoppers: DataFrame, products: DataFrame, branches: DataFrame,
               calendar: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write a star model without a single key violation to ``folder``; return its tables.

    Equal sales rows count as one sale.  A sale is quarantined, with all
    reasons, if it has no id, if a different sale has its id or if its customer,
    product, branch or date is missing.  Dimensions hold every key once.  The key
    audit of what was written is stored beside it as ``key_audit``.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")

    dimensions = {"dim_customer": current_customers(shoppers),
                  "dim_product": products.dropDuplicates(["product_id"]),
                  "dim_branch": branches.dropDuplicates(["branch_id"]),
                  "dim_date": calendar.dropDuplicates(["date"])}
    star = {name: stored(df, name) for name, df in dimensions.items()}
    checked = stored(check_sales(sales, star), "checked_sales")
    stored(checked.where(F.size("reasons") > 0), "quarantine")
    star["fact_sales"] = stored(checked.where(F.size("reasons") == 0).select(*FACT_COLUMNS),
                                "fact_sales")
    stored(audit_star(star), "key_audit")
    return star


def enforce_star_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of a star model whose keys hold (see ``write_star``)."""
    w = Warehouse(spark, data_dir)
    return write_star(w.sales, w.shoppers, w.products, w.branches, w.calendar,
                      new_work_dir(spark, "star-keys"))["fact_sales"]


ENFORCE_STAR_KEYS_SQL = """
WITH s AS (SELECT DISTINCT sale_id, customer_id, product_id, branch_id, quantity, sale_date,
                  total_amount FROM sale_records)
SELECT sale_id, customer_id, product_id, branch_id, date_id, quantity, total_amount
FROM s JOIN calendar_days d ON s.sale_date = d.date
WHERE sale_id IN (SELECT sale_id FROM s GROUP BY 1 HAVING count(*) = 1)
  AND customer_id IN (SELECT customer_id FROM shoppers)
  AND product_id IN (SELECT product_id FROM products)
  AND branch_id IN (SELECT branch_id FROM branches)
"""
