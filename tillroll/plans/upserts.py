"""Writes to the sales history: merge staged rows, plain inserts, deletes.

Each job writes its result as a new version of the sales table (see
``sources.versions``); the version it started from, the given history,
stays readable as version 0.  What is written follows the size of the change,
not of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import latest_by_key, replacements, upsert
from ..session import new_work_dir
from ..sources.tables import SALE_COLUMNS, Warehouse, sale_columns
from ..sources.versions import VersionedTable

VALUES = SALE_COLUMNS[1:]
STAGED_ORDER = ["arrived_at", "file_name", "line_no"]


def sales_table(spark: SparkSession, data_dir: str, label: str = "sales") -> VersionedTable:
    """A versioned sales table in a fresh work folder, starting from the history."""
    return VersionedTable(spark, new_work_dir(spark, label), base=Warehouse(spark, data_dir).sales)


def merge_staged(target: DataFrame, staged: DataFrame, stash: str | None = None) -> DataFrame:
    """Upsert staged rows into ``target`` on sale_id (see ``operators.merge``).

    Per sale_id the staged row with the greatest (arrived_at, file_name,
    line_no) wins; staged rows with a NULL sale_id never match and are each
    inserted once per (file_name, line_no).  The merge reads the winners
    three times (update, matched keys, inserts); with ``stash`` set they are
    computed once and written there.
    """
    winners = latest_by_key(staged, "sale_id", STAGED_ORDER, VALUES)
    if stash:
        winners.write.mode("overwrite").parquet(stash)
        winners = target.sparkSession.read.parquet(stash)
    merged = upsert(target.select(*SALE_COLUMNS), winners.select(*SALE_COLUMNS), "sale_id",
                    VALUES)
    keyless = (staged.filter(F.col("sale_id").isNull())
                     .dropDuplicates(["file_name", "line_no"]).select(*SALE_COLUMNS))
    return sale_columns(merged.unionByName(keyless))


def staged_replacements(target: DataFrame, staged: DataFrame) -> DataFrame:
    """The rows that a merge of staged rows puts into ``target`` (see ``merge_staged``)."""
    winners = latest_by_key(staged, "sale_id", STAGED_ORDER, VALUES).select(*SALE_COLUMNS)
    keyless = (staged.filter(F.col("sale_id").isNull())
                     .dropDuplicates(["file_name", "line_no"]).select(*SALE_COLUMNS))
    return sale_columns(replacements(target, winners, "sale_id").unionByName(keyless))


def merge_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged sales into the history; written as a new table version."""
    table = sales_table(spark, data_dir)
    rows = staged_replacements(table.read(0), Warehouse(spark, data_dir).staged)
    return table.read(table.merge(rows, "sale_id"))


MERGE_STAGED_SALES_SQL = """
WITH d AS (SELECT DISTINCT ON (file_name, line_no) * FROM staged_sales),
w AS (SELECT * FROM d WHERE sale_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY sale_id
                                 ORDER BY arrived_at DESC, file_name DESC, line_no DESC) = 1)
SELECT t.sale_id,
       CASE WHEN w.sale_id IS NULL THEN t.customer_id ELSE w.customer_id END AS customer_id,
       CASE WHEN w.sale_id IS NULL THEN t.product_id ELSE w.product_id END AS product_id,
       CASE WHEN w.sale_id IS NULL THEN t.branch_id ELSE w.branch_id END AS branch_id,
       CASE WHEN w.sale_id IS NULL THEN t.quantity ELSE w.quantity END AS quantity,
       CASE WHEN w.sale_id IS NULL THEN t.sale_date ELSE w.sale_date END AS sale_date,
       CASE WHEN w.sale_id IS NULL THEN t.total_amount ELSE w.total_amount END AS total_amount
FROM sale_records t LEFT JOIN w ON t.sale_id = w.sale_id
UNION ALL
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount FROM w
WHERE sale_id NOT IN (SELECT sale_id FROM sale_records WHERE sale_id IS NOT NULL)
UNION ALL
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount FROM d
WHERE sale_id IS NULL
"""


def append_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every staged row to the history with no key check (a plain insert)."""
    table = sales_table(spark, data_dir)
    version = table.append(sale_columns(Warehouse(spark, data_dir).staged), operation="INSERT")
    return table.read(version).select(*SALE_COLUMNS)


APPEND_STAGED_ROWS_SQL = """
SELECT * FROM sale_records
UNION ALL
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount
FROM staged_sales
"""


def delete_nonpositive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every sale row with zero or negative quantity; NULL quantities stay."""
    table = sales_table(spark, data_dir)
    return table.read(table.delete("quantity <= 0")).select(*SALE_COLUMNS)


DELETE_NONPOSITIVE_QUANTITY_SQL = """
SELECT * FROM sale_records WHERE quantity IS NULL OR quantity > 0
"""
