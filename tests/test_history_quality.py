"""History, stored views, key audits and task monitoring against SQL."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.operators import changelog as cl
from tillroll.plans import history, quality, tasks, views
from tillroll.sources.tables import SALE_COLUMNS
from oracle import compare, duck

CASES = [
    (quality.duplicate_sale_ids, quality.DUPLICATE_SALE_IDS_SQL),
    (quality.missing_customers, quality.MISSING_CUSTOMERS_SQL),
    (quality.invalid_products, quality.INVALID_PRODUCTS_SQL),
    (quality.constraint_audit, quality.CONSTRAINT_AUDIT_SQL),
    (quality.row_counts, quality.ROW_COUNTS_SQL),
    (quality.staged_file_checks, quality.STAGED_FILE_CHECKS_SQL),
    (tasks.load_run_history, tasks.LOAD_RUN_HISTORY_SQL),
    (tasks.task_failure_summary, tasks.TASK_FAILURE_SUMMARY_SQL),
    (history.table_before_version, history.TABLE_BEFORE_VERSION_SQL),
    (history.change_capture, history.CHANGE_CAPTURE_SQL),
    (history.change_inserts, history.CHANGE_INSERTS_SQL),
    (history.change_insert_count, history.CHANGE_INSERT_COUNT_SQL),
    (history.restore_deleted, history.RESTORE_DELETED_SQL),
    (history.clone_state, history.CLONE_STATE_SQL),
    (history.insert_test_sale_into_clone, history.INSERT_TEST_SALE_INTO_CLONE_SQL),
    (history.clone_isolation_diff, history.CLONE_ISOLATION_DIFF_SQL),
    (history.find_deleted_sales, history.FIND_DELETED_SALES_SQL),
    (history.audit_trail_by_version, history.AUDIT_TRAIL_BY_VERSION_SQL),
    (views.materialized_branch_revenue, views.MATERIALIZED_BRANCH_REVENUE_SQL),
    (views.materialized_top_customers, views.MATERIALIZED_TOP_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, which, fn, sql):
    data_dir = os.path.join(data_root, which)
    compare(fn(spark, data_dir), duck(data_dir), sql)


def test_change_law_before_minus_deletes_plus_inserts_is_after(spark, sf_mid):
    log = history._log(spark, sf_mid)
    a = cl.state(log, cl.main_upto(300))
    b = cl.state(log, cl.main_upto(360))
    ch = history.change_capture(spark, sf_mid)
    dels = ch.filter(F.col("change_action") == "DELETE").select(*SALE_COLUMNS)
    ins = ch.filter(F.col("change_action") == "INSERT").select(*SALE_COLUMNS)
    rebuilt = a.exceptAll(dels).unionByName(ins)
    assert rebuilt.exceptAll(b).count() == 0
    assert b.exceptAll(rebuilt).count() == 0


def _log_rows(spark, rows):
    # Small hand-made change log: version, clone, action and a sale row.
    schema = ("version bigint, committed_at timestamp_ntz, operation string, clone_name string, "
              "fork_version bigint, change_action string, sale_id bigint, customer_id bigint, "
              "product_id bigint, branch_id bigint, quantity bigint, sale_date date, "
              "total_amount decimal(12,2)")
    return spark.createDataFrame(rows, schema)


def test_bag_state_keeps_duplicates_and_updates(spark):
    import datetime as d
    from decimal import Decimal
    t = d.datetime(2026, 1, 1)
    day = d.date(2026, 1, 1)
    row1 = (1, 10, 100, 1, 1, day, None)
    row2 = (2, 20, 200, 2, 2, None, Decimal(5))
    upd2 = (2, 20, 200, 2, 3, None, Decimal(7))
    log = _log_rows(spark, [
        (1, t, "COPY", None, None, "INSERT") + row1,
        (1, t, "COPY", None, None, "INSERT") + row1,
        (1, t, "COPY", None, None, "INSERT") + row2,
        (2, t, "MERGE", None, None, "DELETE") + row2,
        (2, t, "MERGE", None, None, "INSERT") + upd2,
        (3, t, "INSERT", "c1", 1, "INSERT") + row2,
    ])
    s1 = sorted(tuple(r) for r in cl.state(log, cl.main_upto(1)).collect())
    assert len(s1) == 3 and s1.count(tuple(row1[:6]) + (None,)) == 2
    ch = cl.diff(log, cl.main_upto(1), cl.main_upto(2)).collect()
    assert sorted((r.change_action, r.is_update, r.quantity) for r in ch) == \
        [("DELETE", True, 2), ("INSERT", True, 3)]
    clone = cl.state(log, cl.clone_state_cond("c1", 1)).collect()
    assert len(clone) == 4


def test_insert_into_clone_leaves_main(spark, sf_small):
    before = history.clone_state(spark, sf_small).count()
    after = history.insert_test_sale_into_clone(spark, sf_small)
    assert after.count() == before + 1
    assert after.filter(F.col("sale_id") == 999).count() >= 1
    main = cl.state(history._log(spark, sf_small), cl.main_upto(10 ** 9))
    assert main.filter((F.col("sale_id") == 999) & (F.col("product_id") == 100001)).count() == 0


def test_interval_diff_equals_full_diff(spark, data_root):
    log = history._log(spark, os.path.join(data_root, "odd"))
    for start, end in [(1, 2), (100, 250), (299, 300), (300, 360), (0, 360)]:
        full = cl.diff(log, cl.main_upto(start), cl.main_upto(end))
        fast = cl.interval_diff(log, start, end)
        assert full.exceptAll(fast).count() == 0 and fast.exceptAll(full).count() == 0


def test_restore_at_an_older_version_adds_just_the_deleted_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    log = spark.read.parquet(f"{data_dir}/sale_log.parquet").where("clone_name IS NULL AND version <= 300")
    last = log.where("operation = 'DELETE'").agg(F.max("version")).first()[0]
    deleted = log.where((F.col("version") == last) & (F.col("change_action") == "DELETE")).count()
    before = cl.state(log, F.lit(True)).count()
    assert history.restore_deleted(spark, data_dir, at=300).count() == before + deleted
