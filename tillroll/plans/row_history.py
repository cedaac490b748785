"""The audit trail of single rows: which states a sale had, and in which versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.changelog import is_insert, is_main
from ..sources.tables import SALE_COLUMNS, Warehouse


def sale_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of the main table's rows with the versions for which it held.

    The log is first reduced to one net change per row and version, so the
    window over a row never holds more entries than the table has versions.
    The table at version v is the rows with ``valid_from <= v`` and
    ``valid_to`` null or greater than v, each taken ``copies`` times.
    """
    log = Warehouse(spark, data_dir).sale_log.where(is_main())
    net = (log.groupBy(*SALE_COLUMNS, "version")
           .agg(F.sum(F.when(is_insert(), 1).otherwise(-1)).alias("net")).where("net != 0"))
    row = Window.partitionBy(*SALE_COLUMNS).orderBy("version")
    upto = row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (net.withColumn("copies", F.greatest(F.sum("net").over(upto), F.lit(0)))
            .withColumn("before", F.lag("copies", 1, 0).over(row)).where("copies != before")
            .withColumn("valid_to", F.lead("version").over(row)).where("copies > 0")
            .select(*SALE_COLUMNS, "copies", F.col("version").alias("valid_from"), "valid_to"))


# Counts the copies of each row anew at each version that touches it.
SALE_ROW_HISTORY_SQL = """
WITH m AS (SELECT struct_pack(sale_id, customer_id, product_id, branch_id, quantity, sale_date,
                              total_amount)::VARCHAR AS r, * FROM sale_log WHERE clone_name IS NULL),
v AS (SELECT DISTINCT r, version FROM m),
c AS (SELECT v.r, v.version, greatest(sum(CASE change_action WHEN 'INSERT' THEN 1 ELSE -1 END), 0) AS n
      FROM v JOIN m ON v.r = m.r AND m.version <= v.version GROUP BY ALL),
s AS (SELECT *, lag(n, 1, 0) OVER (PARTITION BY r ORDER BY version) AS p FROM c),
e AS (SELECT *, lead(version) OVER (PARTITION BY r ORDER BY version) AS t FROM s WHERE n <> p)
SELECT DISTINCT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
       n::BIGINT AS copies, e.version AS valid_from, t AS valid_to
FROM e JOIN m ON e.r = m.r WHERE n > 0
"""
