"""Customer history, merges and retention: SQL over the tables and hand-built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import customers, views
from oracle import compare, duck

JOBS = [
    (customers.merge_customer_files, customers.merge_customer_files_sql()),
    (customers.sales_with_customer_history, customers.SALES_WITH_CUSTOMER_HISTORY_SQL),
    (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL),
    (views.materialized_membership_revenue, views.MATERIALIZED_MEMBERSHIP_REVENUE_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_jobs_equal_sql(spark, data_root, job, sql, size):
    folder = os.path.join(data_root, size)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    compare(job(spark, folder), duck(folder), sql)


def _day(day, hour=0):
    return dt.datetime(2025, 5, day, hour)


def test_a_state_holds_from_its_day_to_the_next(spark):
    # Made-up customers: one moves on the 3rd, twice on the 5th, and has a repeated row.
    rows = [(1, _day(3), "A"), (1, _day(5, 9), "B"), (1, _day(5, 15), "C"), (1, _day(5, 15), "C"),
            (1, _day(5, 15), None), (2, _day(4, 8), "X"), (2, _day(4, 9), "Y")]
    shoppers = spark.createDataFrame(rows, "customer_id long, updated_at timestamp_ntz, city string") \
        .withColumns({"state": F.lit("s"), "membership": F.lit(None).cast("string")})
    found = {(r["customer_id"], r["city"]): (r["from_day"], r["to_day"], r["is_last"])
             for r in customers.customer_periods(shoppers).collect()}
    day = lambda d: dt.date(2025, 5, d)
    assert found == {(1, "A"): (None, day(5), False), (1, "B"): (day(5), day(5), False),
                     (1, "C"): (day(5), None, True), (2, "X"): (None, day(4), False),
                     (2, "Y"): (day(4), None, True)}


def test_merging_the_same_customer_records_again_changes_nothing(spark):
    columns = "customer_id long, first_name string, last_name string, email string, phone string, address string"
    # Made-up customers: 1 is updated on both rows, 2 was changed later than its record, 3 is new.
    shoppers = spark.createDataFrame(
        [(1, "a", "b", None, None, None, "c", _day(1)), (1, "a", "b", "e", None, None, "d", _day(2)),
         (2, "k", "l", None, None, None, "c", _day(9))], f"{columns}, city string, updated_at timestamp_ntz")
    records = spark.createDataFrame(
        [(1, "old", None, None, None, None, _day(3), "f", 2), (1, "new", None, None, None, None, _day(3), "f", 3),
         (2, "no", None, None, None, None, _day(3), "f", 4), (3, "in", None, None, None, None, _day(3), "f", 5),
         (None, "x", None, None, None, None, _day(3), "f", 6)],
        f"{columns}, source_modified_at timestamp_ntz, source_file string, source_line long")
    once = customers.merged_customers(shoppers, records)
    state = lambda df: sorted((r["customer_id"], r["first_name"], r["city"] or "", r["updated_at"]) for r in df.collect())
    assert state(once) == [(1, "new", "c", _day(3)), (1, "new", "d", _day(3)), (2, "k", "c", _day(9)),
                           (3, "in", "", _day(3))]
    assert state(customers.merged_customers(once, records)) == state(once)


def test_moved_customers_take_their_sales_along(spark):
    totals = spark.createDataFrame([(1, 2, 2, 10), (2, 1, 0, None), (3, 1, 1, 5)],
                                   "customer_id long, _rows long, _amounts long, _revenue int")
    totals = totals.withColumn("_revenue", F.col("_revenue").cast("decimal(22,2)"))
    changes = spark.createDataFrame([(3, -1, -1, -5), (4, 1, 1, 7)],
                                    "customer_id long, _rows long, _amounts long, _revenue int")
    group = lambda *rows: spark.createDataFrame(rows, "customer_id long, membership string, state string")
    before = group((1, "Gold", "CA"), (2, "Gold", "CA"), (3, "Silver", None))
    after = group((1, "Gold", "NY"), (2, "Gold", "CA"), (3, "Silver", None), (4, None, None))
    view, _ = views.refresh_membership_revenue(views._member_groups(totals, before, 1), totals, changes,
                                               before, after)
    assert {tuple(r) for r in view.select("membership", "state", "customers", "rows", "amounts").collect()} == {
        ("Gold", "NY", 1, 2, 2), ("Gold", "CA", 1, 1, 0), (None, None, 1, 1, 1)}
