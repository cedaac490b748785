"""The daily load task: merge staged sales at each due time and report every run.

The task is due daily at 01:00 by the clock of ``arrived_at``.  A run takes
the staged rows that arrived since the previous due time.  ``run_due_loads``
catches up on all runs that are due and not finished yet.  Because a later
arrival always wins over an earlier one, the runs need not be merged one by
one: one merge writes the history, and what each run did to it follows from
the order of each sale's arrivals.  A backlog of months so costs one pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import ntz_literal, utc_now
from ..session import new_work_dir
from ..sources.tables import Warehouse, read_if_written
from ..sources.versions import VersionedTable
from .upserts import STAGED_ORDER, staged_replacements

TASK_NAME = "daily_sales_load"
REPORT = ["scheduled_time", "staged_rows", "inserted_rows", "updated_rows", "table_rows",
          "table_revenue"]


def due_time(arrived: Column) -> Column:
    """The first 01:00 after ``arrived``; a row arriving at 01:00 waits for the next day."""
    day = F.to_date(arrived - F.expr("INTERVAL 1 HOUR"))
    return F.date_add(day, 1).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")


def _or_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def run_effects(table: DataFrame, staged: DataFrame) -> DataFrame:
    """Per due time with arrivals: rows taken, inserted and updated, and the revenue it adds.

    ``staged`` holds each staged row once, with its ``due`` time.  ``_revenue``
    and ``_amounts`` are the changes of the table's revenue and of its number
    of rows with an amount.
    """
    winners = (staged.filter(F.col("sale_id").isNotNull()).groupBy("sale_id", "due")
                     .agg(F.max_by("total_amount", F.struct(*STAGED_ORDER)).alias("amount")))
    before = (table.select("sale_id", "total_amount")
                   .join(winners.select("sale_id"), "sale_id", "left_semi").groupBy("sale_id")
                   .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue"),
                        F.count("total_amount").alias("amounts")))
    runs = Window.partitionBy("sale_id").orderBy("due")
    earlier, first = F.lag("amount").over(runs), F.row_number().over(runs) == 1
    # The rows a sale has once it was merged: those of the table, or the one inserted.
    copies = F.greatest(_or_zero(F.col("rows")), F.lit(1))
    steps = winners.join(before, "sale_id", "left").select(
        "due", "amount", copies.alias("copies"),
        F.when(first, _or_zero(F.col("rows"))).otherwise(copies).alias("matched"),
        _or_zero(F.when(first, F.col("revenue")).otherwise(earlier * copies)).alias("old_revenue"),
        _or_zero(F.when(first, F.col("amounts"))
                  .otherwise(F.when(earlier.isNotNull(), copies))).alias("old_amounts"))
    keyed = steps.select(
        "due", F.lit(0).alias("staged"), (F.col("copies") - F.col("matched")).alias("inserted"),
        F.col("matched").alias("updated"),
        (_or_zero(F.col("amount") * F.col("copies")) - F.col("old_revenue")).alias("revenue"),
        (_or_zero(F.when(F.col("amount").isNotNull(), F.col("copies"))) - F.col("old_amounts"))
        .alias("amounts"))
    keyless = F.col("sale_id").isNull()
    taken = staged.select(
        "due", F.lit(1).alias("staged"), F.when(keyless, 1).otherwise(0).alias("inserted"),
        F.lit(0).alias("updated"),
        _or_zero(F.when(keyless, F.col("total_amount"))).alias("revenue"),
        F.when(keyless & F.col("total_amount").isNotNull(), 1).otherwise(0).alias("amounts"))
    return keyed.unionByName(taken).groupBy("due").agg(
        F.sum("staged").alias("staged_rows"), F.sum("inserted").alias("inserted_rows"),
        F.sum("updated").alias("updated_rows"), F.sum("revenue").alias("_revenue"),
        F.sum("amounts").alias("_amounts"))


def run_reports(table: DataFrame, staged: DataFrame, first: dt.datetime,
                last: dt.datetime) -> DataFrame:
    """One row per due time from ``first`` to ``last``, idle runs included."""
    due = F.explode(F.sequence(ntz_literal(first), ntz_literal(last), F.expr("INTERVAL 1 DAY")))
    runs = table.sparkSession.range(1).select(due.alias("due"))
    start = table.agg(F.count(F.lit(1)), F.sum("total_amount"), F.count("total_amount")).first()
    # One row per day, so this window over all runs stays small.
    so_far = Window.orderBy("due").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def total(change: str, initial) -> Column:
        return F.lit(initial or 0) + F.sum(_or_zero(F.col(change))).over(so_far)

    return runs.join(run_effects(table, staged), "due", "left").select(
        F.col("due").alias("scheduled_time"),
        *[_or_zero(F.col(c)).cast("bigint").alias(c)
          for c in ["staged_rows", "inserted_rows", "updated_rows"]],
        total("inserted_rows", start[0]).cast("bigint").alias("table_rows"),
        F.when(total("_amounts", start[2]) > 0, total("_revenue", start[1]))
         .cast("decimal(22,2)").alias("table_revenue"))


def run_history(spark: SparkSession, work_dir: str, table: VersionedTable) -> DataFrame | None:
    """The records of all finished runs; None before the first."""
    records = read_if_written(spark, f"{work_dir}/runs")
    return None if records is None else records.filter(F.col("version").isin(table.versions()))


def run_due_loads(spark: SparkSession, history: DataFrame, staged: DataFrame, work_dir: str,
                  until: dt.datetime | None = None) -> DataFrame:
    """Carry out every run due by ``until`` and not finished yet; return all runs' reports.

    ``until`` defaults to the first due time after the last arrival.  Run
    records are written under the number of the table version that the merge
    then publishes, and count only once it is published: a start after a
    failure repeats the unfinished runs and no others.  A failed start leaves
    a record with its error in ``<work_dir>/failures``.  Without staged rows
    no run is due and the result is empty.
    """
    table = VersionedTable(spark, f"{work_dir}/sales", base=history)
    staged = staged.withColumn("due", due_time(F.col("arrived_at")))
    finished = run_history(spark, work_dir, table)
    done = finished.agg(F.max("scheduled_time")).first()[0] if finished is not None else None
    first, last = staged.agg(F.min("due"), F.max("due")).first()
    first = done + dt.timedelta(days=1) if done else first
    if until and last:
        last = until.replace(hour=1, minute=0, second=0, microsecond=0)
        last = last if last <= until else last - dt.timedelta(days=1)
    version = table.current_version() + 1
    if first and first <= last:
        try:
            pending = (staged.filter(F.col("due").between(ntz_literal(first), ntz_literal(last)))
                             .dropDuplicates(["file_name", "line_no"]))
            pending.write.mode("overwrite").parquet(f"{work_dir}/taken/version={version}")
            pending = spark.read.parquet(f"{work_dir}/taken/version={version}")
            current = table.read()
            (run_reports(current, pending, first, last)
             .select(F.lit(TASK_NAME).alias("name"), F.lit("SUCCEEDED").alias("state"), *REPORT,
                     utc_now().alias("completed_time"),
                     F.lit(None).cast("string").alias("error_message"))
             .write.mode("overwrite").parquet(f"{work_dir}/runs/version={version}"))
            if pending.isEmpty():
                table.append(current.limit(0), version, "MERGE")  # idle runs rewrite nothing
            else:
                table.merge(staged_replacements(current, pending), "sale_id", version)
        except Exception as error:
            spark.range(1).select(
                F.lit(TASK_NAME).alias("name"), F.lit("FAILED").alias("state"),
                ntz_literal(first).alias("scheduled_time"), utc_now().alias("completed_time"),
                F.lit(str(error)).alias("error_message")
            ).write.mode("append").parquet(f"{work_dir}/failures")
            raise
    finished = run_history(spark, work_dir, table)
    if finished is None:
        return run_reports(history.limit(0), staged.limit(0), dt.datetime(2000, 1, 1),
                           dt.datetime(2000, 1, 1)).limit(0)
    return finished.select(*REPORT)


def scheduled_load_runs(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Run the daily load at each of its due times over all staged sales; one row per run.

    Calls given the same ``work_dir`` continue the same history.
    """
    w = Warehouse(spark, data_dir)
    return run_due_loads(spark, w.sales, w.staged, work_dir or new_work_dir(spark, "daily-loads"))
