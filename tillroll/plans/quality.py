"""Data-quality jobs: repeated keys, unknown references, key audits, load checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import key_shares, split_join
from ..operators.keys import (duplicate_keys, orphan_count, orphans,
                              primary_key_violations)
from ..sources.tables import WAREHOUSE_TABLES, Warehouse


def duplicate_sale_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids carried by two or more rows of the sales history."""
    return duplicate_keys(Warehouse(spark, data_dir).sales, "sale_id")


DUPLICATE_SALE_IDS_SQL = """
SELECT sale_id, count(*) AS record_count FROM sale_records GROUP BY 1 HAVING count(*) >= 2
"""


def missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose customer id is NULL or absent from the customer master."""
    w = Warehouse(spark, data_dir)
    return orphans(w.sales.select("sale_id", "customer_id"), w.shoppers, "customer_id")


MISSING_CUSTOMERS_SQL = """
SELECT s.sale_id, s.customer_id FROM sale_records s
WHERE s.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = s.customer_id)
"""


def invalid_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose product id is NULL or absent from the product table."""
    w = Warehouse(spark, data_dir)
    return orphans(w.sales.select("sale_id", "product_id"), w.products, "product_id")


INVALID_PRODUCTS_SQL = """
SELECT s.sale_id, s.product_id FROM sale_records s
WHERE s.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
"""

# The star model's declared keys: (check, table, column) for primary keys and
# (check, fact column, dimension table, dimension column) for foreign keys.
PRIMARY_KEYS = [("pk_customer", "shoppers", "customer_id"),
                ("pk_product", "products", "product_id"),
                ("pk_branch", "branches", "branch_id"),
                ("pk_date", "calendar_days", "date_id"),
                ("pk_sale", "sale_records", "sale_id")]
FOREIGN_KEYS = [("fk_customer", "customer_id", "shoppers", "customer_id"),
                ("fk_product", "product_id", "products", "product_id"),
                ("fk_branch", "branch_id", "branches", "branch_id"),
                ("fk_date", "sale_date", "calendar_days", "date")]


def audit_keys(tables: dict[str, DataFrame], fact: str = "sale_records",
               primary: list[tuple] | None = None,
               foreign: list[tuple] | None = None) -> DataFrame:
    """Violation count of every declared primary and foreign key.

    ``tables`` maps table names to DataFrames (the source tables or a
    written star model).  Each check is one small aggregation; the one-row
    results are unioned.
    """
    primary = PRIMARY_KEYS if primary is None else primary
    foreign = FOREIGN_KEYS if foreign is None else foreign
    parts = []
    for check, table, column in primary:
        v = primary_key_violations(tables[table].select(column), column)
        parts.append(v.select(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
                              F.lit(column).alias("column_name"), "violations"))
    for check, column, dim, dim_column in foreign:
        v = orphan_count(tables[fact].select(column), tables[dim], column, dim_column)
        parts.append(v.select(F.lit(check).alias("check_name"), F.lit(fact).alias("table_name"),
                              F.lit(column).alias("column_name"), "violations"))
    return reduce(DataFrame.unionByName, parts)


# The same keys as declared on the written star model.
STAR_PRIMARY_KEYS = [("pk_customer", "dim_customer", "customer_id"),
                     ("pk_product", "dim_product", "product_id"),
                     ("pk_branch", "dim_branch", "branch_id"),
                     ("pk_date", "dim_date", "date_id"),
                     ("pk_sale", "fact_sales", "sale_id")]
STAR_FOREIGN_KEYS = [("fk_customer", "customer_id", "dim_customer", "customer_id"),
                     ("fk_product", "product_id", "dim_product", "product_id"),
                     ("fk_branch", "branch_id", "dim_branch", "branch_id"),
                     ("fk_date", "date_id", "dim_date", "date_id")]


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each declared primary and foreign key of the star model."""
    w = Warehouse(spark, data_dir)
    names = ["shoppers", "products", "branches", "calendar_days", "sale_records"]
    return audit_keys({n: w.table(n) for n in names})


CONSTRAINT_AUDIT_SQL = """
SELECT 'pk_customer' AS check_name, 'shoppers' AS table_name, 'customer_id' AS column_name,
       coalesce(sum(n), 0)::BIGINT AS violations
FROM (SELECT customer_id k, count(*) n FROM shoppers GROUP BY 1) WHERE k IS NULL OR n > 1
UNION ALL
SELECT 'pk_product', 'products', 'product_id', coalesce(sum(n), 0)::BIGINT
FROM (SELECT product_id k, count(*) n FROM products GROUP BY 1) WHERE k IS NULL OR n > 1
UNION ALL
SELECT 'pk_branch', 'branches', 'branch_id', coalesce(sum(n), 0)::BIGINT
FROM (SELECT branch_id k, count(*) n FROM branches GROUP BY 1) WHERE k IS NULL OR n > 1
UNION ALL
SELECT 'pk_date', 'calendar_days', 'date_id', coalesce(sum(n), 0)::BIGINT
FROM (SELECT date_id k, count(*) n FROM calendar_days GROUP BY 1) WHERE k IS NULL OR n > 1
UNION ALL
SELECT 'pk_sale', 'sale_records', 'sale_id', coalesce(sum(n), 0)::BIGINT
FROM (SELECT sale_id k, count(*) n FROM sale_records GROUP BY 1) WHERE k IS NULL OR n > 1
UNION ALL
SELECT 'fk_customer', 'sale_records', 'customer_id', count(*) FROM sale_records s
WHERE s.customer_id IS NULL OR s.customer_id NOT IN (SELECT customer_id FROM shoppers
                                                     WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'fk_product', 'sale_records', 'product_id', count(*) FROM sale_records s
WHERE s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM products
                                                   WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'fk_branch', 'sale_records', 'branch_id', count(*) FROM sale_records s
WHERE s.branch_id IS NULL OR s.branch_id NOT IN (SELECT branch_id FROM branches
                                                 WHERE branch_id IS NOT NULL)
UNION ALL
SELECT 'fk_date', 'sale_records', 'sale_date', count(*) FROM sale_records s
WHERE s.sale_date IS NULL OR s.sale_date NOT IN (SELECT date FROM calendar_days
                                                 WHERE date IS NOT NULL)
"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every warehouse table (Parquet footers answer most of it)."""
    w = Warehouse(spark, data_dir)
    parts = [w.table(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in WAREHOUSE_TABLES]
    return reduce(DataFrame.unionByName, parts)


ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}" for n in WAREHOUSE_TABLES)


def staged_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged file, before merging: null keys, repeated keys, orphans, new vs existing."""
    w = Warehouse(spark, data_dir)
    return file_checks(w.staged, w.sales, w.shoppers, w.products, w.branches)


def file_checks(staged: DataFrame, sales: DataFrame, shoppers: DataFrame, products: DataFrame,
                branches: DataFrame) -> DataFrame:
    """Per staged file: null keys, repeated keys, orphans, new versus existing keys.

    Staged rows are counted once per (file_name, line_no).  Reference checks
    use left joins to distinct key sets, which deal the walk-in customer and
    rows without a key over many tasks; the sales history is first cut down
    to the staged keys with a semi join.
    """
    hot = key_shares(staged, "customer_id")
    staged = (staged.select("file_name", "line_no", "sale_id", "customer_id", "product_id",
                            "branch_id").dropDuplicates(["file_name", "line_no"]))
    lines_per_key = (staged.filter(F.col("sale_id").isNotNull()).groupBy("sale_id")
                           .agg(F.count(F.lit(1)).alias("_lines")))

    def known(df: DataFrame, col: str, flag: str) -> DataFrame:
        return (df.select(F.col(col).alias(col)).filter(F.col(col).isNotNull()).distinct()
                  .withColumn(flag, F.lit(True)))

    staged_keys = staged.select("sale_id").filter(F.col("sale_id").isNotNull()).distinct()
    history_keys = (sales.select("sale_id").join(staged_keys, "sale_id", "left_semi")
                     .distinct().withColumn("_existing", F.lit(True)))
    keyed = split_join(staged, lines_per_key.join(history_keys, "sale_id", "left"), "sale_id",
                       "left", hot={})
    checked = (split_join(keyed, known(shoppers, "customer_id", "_cust"), "customer_id", "left",
                          hot=hot)
               .join(known(products, "product_id", "_prod"), "product_id", "left")
               .join(known(branches, "branch_id", "_branch"), "branch_id", "left"))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        n(F.col("sale_id").isNull()).alias("null_sale_ids"),
        n(F.col("_lines") > 1).alias("repeated_keys"),
        n(F.col("_cust").isNull()).alias("missing_customers"),
        n(F.col("_prod").isNull()).alias("invalid_products"),
        n(F.col("_branch").isNull()).alias("unknown_branches"),
        n(F.col("sale_id").isNotNull() & F.col("_existing").isNull()).alias("new_keys"),
        n(F.col("_existing").isNotNull()).alias("existing_keys"))


STAGED_FILE_CHECKS_SQL = """
WITH s AS (SELECT DISTINCT ON (file_name, line_no) * FROM staged_sales),
k AS (SELECT sale_id, count(*) AS n FROM s WHERE sale_id IS NOT NULL GROUP BY 1)
SELECT s.file_name, count(*) AS row_count,
  sum(CASE WHEN s.sale_id IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_sale_ids,
  sum(CASE WHEN k.n > 1 THEN 1 ELSE 0 END)::BIGINT AS repeated_keys,
  sum(CASE WHEN s.customer_id IS NULL OR s.customer_id NOT IN
      (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) THEN 1 ELSE 0 END)::BIGINT
      AS missing_customers,
  sum(CASE WHEN s.product_id IS NULL OR s.product_id NOT IN
      (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 1 ELSE 0 END)::BIGINT
      AS invalid_products,
  sum(CASE WHEN s.branch_id IS NULL OR s.branch_id NOT IN
      (SELECT branch_id FROM branches WHERE branch_id IS NOT NULL) THEN 1 ELSE 0 END)::BIGINT
      AS unknown_branches,
  sum(CASE WHEN s.sale_id IS NOT NULL AND s.sale_id NOT IN
      (SELECT sale_id FROM sale_records) THEN 1 ELSE 0 END)::BIGINT AS new_keys,
  sum(CASE WHEN s.sale_id IN (SELECT sale_id FROM sale_records) THEN 1 ELSE 0 END)::BIGINT
      AS existing_keys
FROM s LEFT JOIN k ON s.sale_id = k.sale_id
GROUP BY 1
"""
