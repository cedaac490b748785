"""Point-in-time reads, change capture, restores and clones over the sales log.

The sales table's history is the change log ``sale_log`` (see
``operators.changelog``).  Jobs that write (a restore, an insert into a
clone) append their own log rows to a log extension in the work area and
read the union of the original log and that extension, so the original log
is never rewritten and nothing is copied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_now
from ..operators import changelog as cl
from ..operators.merge import literal_rows
from ..session import new_work_dir
from ..sources.tables import SALE_COLUMNS, Warehouse, sale_columns


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).sale_log.select(*cl.LOG_COLUMNS)


class LogTable:
    """A change-logged table: the given log plus the rows this job appends."""

    def __init__(self, spark: SparkSession, log: DataFrame, work_dir: str):
        self.spark = spark
        self.base = log
        self.extension = f"{work_dir}/log_extension"
        self.appended = False

    def log(self) -> DataFrame:
        if not self.appended:
            return self.base
        return self.base.unionByName(self.spark.read.parquet(self.extension))

    def append(self, rows: DataFrame, version: int, operation: str, action: str,
               clone: str | None = None, fork: int | None = None) -> None:
        out = sale_columns(rows).select(
            F.lit(version).cast("bigint").alias("version"),
            utc_now().alias("committed_at"),
            F.lit(operation).alias("operation"),
            F.lit(clone).cast("string").alias("clone_name"),
            F.lit(fork).cast("bigint").alias("fork_version"),
            F.lit(action).alias("change_action"), *SALE_COLUMNS)
        out.write.mode("append").parquet(self.extension)
        self.appended = True


def table_before_version(spark: SparkSession, data_dir: str, version: int = 250) -> DataFrame:
    """The main table as it was just before ``version`` was committed."""
    return cl.state(_log(spark, data_dir), cl.main_upto(version, inclusive=False))


TABLE_BEFORE_VERSION_SQL = """
WITH c AS (
  SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
         greatest(sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE 0 END)
                - sum(CASE WHEN change_action = 'DELETE' THEN 1 ELSE 0 END), 0) AS n
  FROM sale_log WHERE clone_name IS NULL AND version < 250
  GROUP BY ALL)
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount
FROM c, range(n::BIGINT)
"""


def change_capture(spark: SparkSession, data_dir: str, start: int = 300,
                   end: int = 360) -> DataFrame:
    """Net row changes of the main table from ``start`` to ``end``."""
    return cl.interval_diff(_log(spark, data_dir), start, end)


_CHANGES_CTE = """
WITH c AS (
  SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
    greatest(sum(CASE WHEN change_action = 'INSERT' AND version <= 300 THEN 1 ELSE 0 END)
           - sum(CASE WHEN change_action = 'DELETE' AND version <= 300 THEN 1 ELSE 0 END), 0) a,
    greatest(sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE 0 END)
           - sum(CASE WHEN change_action = 'DELETE' THEN 1 ELSE 0 END), 0) b
  FROM sale_log WHERE clone_name IS NULL AND version <= 360
  GROUP BY ALL),
n AS (SELECT *, b - a AS net FROM c WHERE b <> a),
f AS (SELECT sale_id, bool_or(net > 0) AND bool_or(net < 0) AS upd
      FROM n WHERE sale_id IS NOT NULL GROUP BY 1)
"""

CHANGE_CAPTURE_SQL = _CHANGES_CTE + """
SELECT n.sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
       CASE WHEN net > 0 THEN 'INSERT' ELSE 'DELETE' END AS change_action,
       coalesce(f.upd, false) AS is_update
FROM n LEFT JOIN f ON n.sale_id = f.sale_id, range(abs(net)::BIGINT)
"""


def change_inserts(spark: SparkSession, data_dir: str, start: int = 300,
                   end: int = 360) -> DataFrame:
    """The INSERT side of the net changes, new sides of updates included."""
    return change_capture(spark, data_dir, start, end).filter(F.col("change_action") == "INSERT")


CHANGE_INSERTS_SQL = _CHANGES_CTE + """
SELECT n.sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
       'INSERT' AS change_action, coalesce(f.upd, false) AS is_update
FROM n LEFT JOIN f ON n.sale_id = f.sale_id, range(net::BIGINT)
WHERE net > 0
"""


def change_insert_count(spark: SparkSession, data_dir: str, start: int = 300,
                        end: int = 360) -> DataFrame:
    """How many rows newly arrived in the main table between two versions."""
    counts = cl.bag_counts(cl.touched_rows(_log(spark, data_dir), start, end),
                           {"_a": cl.main_upto(start), "_b": cl.main_upto(end)})
    return counts.agg(F.coalesce(F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))),
                                 F.lit(0)).cast("bigint").alias("inserted_rows"))


CHANGE_INSERT_COUNT_SQL = _CHANGES_CTE + """
SELECT coalesce(sum(CASE WHEN net > 0 THEN net ELSE 0 END), 0)::BIGINT AS inserted_rows FROM n
"""


def restore_deleted(spark: SparkSession, data_dir: str, at: int = 360) -> DataFrame:
    """Re-insert the rows removed by the latest DELETE statement up to ``at``.

    The restore is committed as a new version (operation RESTORE) after every
    version of the log, whatever ``at`` is; the result is the table at ``at`` with the restored rows
    appended.
    """
    work = new_work_dir(spark, "restore")
    table = LogTable(spark, _log(spark, data_dir), work)
    log = table.log()
    main = log.filter(cl.is_main() & (F.col("version") <= at))
    last_delete = main.agg(
        F.max(F.when(F.col("operation") == "DELETE", F.col("version")))).first()[0]
    current = cl.state(log, cl.main_upto(at))
    if last_delete is None:
        return current
    deleted = main.filter((F.col("version") == last_delete) & cl.is_delete())
    version = log.agg(F.max("version")).first()[0] + 1
    table.append(deleted, version, "RESTORE", "INSERT")
    # The restored rows are appended to the table as it stands, as a plain
    # re-insert does, whatever copies of them are already present.
    restored = table.log().filter(cl.is_main() & (F.col("version") == version))
    return current.unionByName(restored.select(*SALE_COLUMNS))


RESTORE_DELETED_SQL = """
WITH c AS (
  SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
         greatest(sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE 0 END)
                - sum(CASE WHEN change_action = 'DELETE' THEN 1 ELSE 0 END), 0) AS n
  FROM sale_log WHERE clone_name IS NULL AND version <= 360 GROUP BY ALL),
d AS (SELECT max(version) AS v FROM sale_log
      WHERE clone_name IS NULL AND operation = 'DELETE' AND version <= 360)
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount
FROM c, range(n::BIGINT)
UNION ALL
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount
FROM sale_log, d
WHERE clone_name IS NULL AND change_action = 'DELETE' AND version = d.v
"""


def clone_state(spark: SparkSession, data_dir: str, clone: str = "qa_clone") -> DataFrame:
    """A clone's own current table: main up to its fork plus its own writes."""
    log = _log(spark, data_dir)
    fork = cl.fork_version(log, clone)
    if fork is None:
        raise ValueError(f"no clone named {clone!r} in the log")
    return cl.state(log, cl.clone_state_cond(clone, fork))


_CLONE_CTE = """
WITH fv AS (SELECT max(fork_version) AS f FROM sale_log WHERE clone_name = 'qa_clone'),
cc AS (
  SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
         greatest(sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE 0 END)
                - sum(CASE WHEN change_action = 'DELETE' THEN 1 ELSE 0 END), 0) AS n
  FROM sale_log, fv
  WHERE (clone_name IS NULL AND version <= fv.f) OR clone_name = 'qa_clone'
  GROUP BY ALL)
"""

CLONE_STATE_SQL = _CLONE_CTE + """
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount
FROM cc, range(n::BIGINT)
"""


def insert_into_clone(spark: SparkSession, data_dir: str, rows: DataFrame,
                      clone: str = "qa_clone") -> DataFrame:
    """Append literal rows to a clone only, as a new clone version.

    The main table's log is untouched; the rows live in the clone's part of
    the log extension.  Returns the clone's table after the insert.
    """
    work = new_work_dir(spark, "clone-insert")
    table = LogTable(spark, _log(spark, data_dir), work)
    log = table.log()
    fork = cl.fork_version(log, clone)
    if fork is None:
        raise ValueError(f"no clone named {clone!r} in the log")
    last = log.filter(cl.clone_rows(clone)).agg(F.max("version")).first()[0]
    new_version = max(last or fork, fork) + 1
    before = cl.state(log, cl.clone_state_cond(clone, fork))
    table.append(rows, new_version, "INSERT", "INSERT", clone=clone, fork=fork)
    added = table.log().filter(cl.clone_rows(clone) & (F.col("version") == new_version))
    return before.unionByName(added.select(*SALE_COLUMNS))


# The hand-written test sale added to the clone.
TEST_SALE = (999, 1, 100001, 1, 1, dt.date(2026, 6, 30), "60000.00")


def insert_test_sale_into_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one hand-written sale to the clone qa_clone, leaving main untouched."""
    like = _log(spark, data_dir).select(*SALE_COLUMNS)
    return insert_into_clone(spark, data_dir, literal_rows(spark, [TEST_SALE], like), "qa_clone")


INSERT_TEST_SALE_INTO_CLONE_SQL = _CLONE_CTE + """
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount
FROM cc, range(n::BIGINT)
UNION ALL
SELECT 999, 1, 100001, 1, 1, DATE '2026-06-30', 60000.00::DECIMAL(12,2)
"""


def clone_isolation_diff(spark: SparkSession, data_dir: str, clone: str = "qa_clone",
                         at: int = 360) -> DataFrame:
    """Rows only the clone has ('clone_only') and only main at ``at`` has ('main_only')."""
    log = _log(spark, data_dir)
    fork = cl.fork_version(log, clone)
    if fork is None:
        raise ValueError(f"no clone named {clone!r} in the log")
    # Only rows the clone wrote, or main wrote between the fork and ``at``,
    # can differ between the two sides.
    version = F.col("version")
    lo, hi = min(fork, at), max(fork, at)
    changed = cl.clone_rows(clone) | (cl.is_main() & (version > lo) & (version <= hi))
    rows = cl.rows_touched_by(log, changed, cl.main_upto(hi) | cl.clone_rows(clone))
    counts = cl.bag_counts(rows, {"_c": cl.clone_state_cond(clone, fork),
                                  "_m": cl.main_upto(at)})
    net = counts.select(*SALE_COLUMNS, (F.col("_c") - F.col("_m")).alias("_net")) \
                .filter(F.col("_net") != 0)
    sided = net.select(*SALE_COLUMNS,
                       F.when(F.col("_net") > 0, F.lit("clone_only"))
                        .otherwise(F.lit("main_only")).alias("side"),
                       F.abs(F.col("_net")).alias("_n"))
    return cl.expand(sided, "_n").select(*SALE_COLUMNS, "side")


CLONE_ISOLATION_DIFF_SQL = """
WITH fv AS (SELECT max(fork_version) AS f FROM sale_log WHERE clone_name = 'qa_clone'),
c AS (
  SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
    greatest(sum(CASE WHEN change_action = 'INSERT' AND ((clone_name IS NULL AND version <= fv.f)
                      OR clone_name = 'qa_clone') THEN 1 ELSE 0 END)
           - sum(CASE WHEN change_action = 'DELETE' AND ((clone_name IS NULL AND version <= fv.f)
                      OR clone_name = 'qa_clone') THEN 1 ELSE 0 END), 0) AS cn,
    greatest(sum(CASE WHEN change_action = 'INSERT' AND clone_name IS NULL AND version <= 360
                 THEN 1 ELSE 0 END)
           - sum(CASE WHEN change_action = 'DELETE' AND clone_name IS NULL AND version <= 360
                 THEN 1 ELSE 0 END), 0) AS mn
  FROM sale_log, fv GROUP BY ALL)
SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
       CASE WHEN cn > mn THEN 'clone_only' ELSE 'main_only' END AS side
FROM c, range(abs(cn - mn)::BIGINT)
WHERE cn <> mn
"""


def audit_trail_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per committed statement of the table and its clones.

    Counted in two partial aggregations: first per (line, version, sale_id),
    which also finds keys with both an insert and a delete, then per
    (line, version).
    """
    log = _log(spark, data_dir).withColumn(
        "line", F.coalesce(F.col("clone_name"), F.lit("main")))
    per_key = log.groupBy("line", "version", "sale_id").agg(
        F.max("operation").alias("operation"), F.max("committed_at").alias("committed_at"),
        F.sum(F.when(cl.is_insert(), 1).otherwise(0)).alias("_ins"),
        F.sum(F.when(cl.is_delete(), 1).otherwise(0)).alias("_del"))
    return per_key.groupBy("line", "version").agg(
        F.max("operation").alias("operation"), F.max("committed_at").alias("committed_at"),
        F.sum("_ins").cast("bigint").alias("inserted_rows"),
        F.sum("_del").cast("bigint").alias("deleted_rows"),
        F.sum(F.when(F.col("sale_id").isNotNull() & (F.col("_ins") > 0) & (F.col("_del") > 0),
                     1).otherwise(0)).cast("bigint").alias("updated_keys"))


AUDIT_TRAIL_BY_VERSION_SQL = """
WITH k AS (
  SELECT coalesce(clone_name, 'main') AS line, version, sale_id,
         max(operation) AS operation, max(committed_at) AS committed_at,
         sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE 0 END) AS i,
         sum(CASE WHEN change_action = 'DELETE' THEN 1 ELSE 0 END) AS d
  FROM sale_log GROUP BY 1, 2, 3)
SELECT line, version, max(operation) AS operation, max(committed_at) AS committed_at,
       sum(i)::BIGINT AS inserted_rows, sum(d)::BIGINT AS deleted_rows,
       sum(CASE WHEN sale_id IS NOT NULL AND i > 0 AND d > 0 THEN 1 ELSE 0 END)::BIGINT
         AS updated_keys
FROM k GROUP BY 1, 2
"""


def find_deleted_sales(spark: SparkSession, data_dir: str, clone: str = "qa_clone") -> DataFrame:
    """The sales removed by the latest delete, looked up in three places.

    ``place`` is ``before_delete`` (the main table just before that delete),
    ``main`` (the current main table) or the name of the clone; each row comes
    as often as that table holds it.
    """
    log = Warehouse(spark, data_dir).sale_log
    main, own = cl.is_main(), F.col("clone_name") == clone
    last, fork = log.agg(
        F.max(F.when(main & (F.col("operation") == "DELETE"), F.col("version"))),
        F.max(F.when(own, F.col("fork_version")))).first()
    deleted = (log.filter(main & cl.is_delete() & (F.col("version") == F.lit(last)))
               .select("sale_id").filter("sale_id IS NOT NULL").distinct())
    of_sale = log.join(deleted, "sale_id", "left_semi")
    places = F.array_compact(F.array(
        F.when(main & (F.col("version") < F.lit(last)), F.lit("before_delete")),
        F.when(main, F.lit("main")),
        F.when((main & (F.col("version") <= F.lit(fork))) | own, F.lit(clone))))
    counted = (of_sale.select(F.explode(places).alias("place"), *SALE_COLUMNS,
                              F.when(cl.is_insert(), 1).when(cl.is_delete(), -1).alias("_change"))
               .groupBy("place", *SALE_COLUMNS).agg(F.sum("_change").alias("_n")))
    return cl.expand(counted, "_n").select("place", *SALE_COLUMNS)


FIND_DELETED_SALES_SQL = """
WITH d AS (SELECT max(version) AS v FROM sale_log WHERE clone_name IS NULL AND operation = 'DELETE'),
k AS (SELECT max(fork_version) AS v FROM sale_log WHERE clone_name = 'qa_clone'),
s AS (SELECT DISTINCT sale_id FROM sale_log, d
      WHERE clone_name IS NULL AND change_action = 'DELETE' AND version = d.v),
p AS (
  SELECT 'before_delete' AS place, l.* FROM sale_log l, d WHERE clone_name IS NULL AND version < d.v
  UNION ALL SELECT 'main', l.* FROM sale_log l WHERE clone_name IS NULL
  UNION ALL SELECT 'qa_clone', l.* FROM sale_log l, k
            WHERE (clone_name IS NULL AND version <= k.v) OR clone_name = 'qa_clone'),
c AS (SELECT place, sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
             greatest(sum(CASE change_action WHEN 'INSERT' THEN 1 ELSE -1 END), 0) AS n
      FROM p JOIN s USING (sale_id) GROUP BY ALL)
SELECT place, sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount
FROM c, range(n::BIGINT)
"""
