"""The night's work: landed files merged, the star model rebuilt, monthly figures published."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ntz_literal, utc_now
from ..session import new_work_dir
from ..sources.tables import Warehouse
from ..streaming.incremental import IncrementalLoad, LandedArrivals
from .customers import merge_customer_files
from .star_keys import write_star

NAME = "nightly_warehouse_refresh"


def branch_months(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales, customers, units and revenue per branch and month of a star fact."""
    months = calendar.select("date_id", F.trunc("date", "month").alias("month_start"))
    return (fact.join(months, "date_id").groupBy("branch_id", "month_start")
            .agg(F.count("*").alias("sales"), F.count_distinct("customer_id").alias("customers"),
                 F.sum("quantity").alias("units"),
                 F.sum("total_amount").cast("decimal(22,2)").alias("revenue")))


def nightly_warehouse_refresh(spark: SparkSession, data_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """Merge landed sales and customer files, enforce the star's keys, return monthly branch figures.

    Calls given the same ``work_dir`` continue the same tables: files merged on
    an earlier night are known by their content, so a night without new files
    changes nothing.  Bad lines of both kinds of files and rejected sales are
    quarantined.  Every night adds a record to ``<work_dir>/runs``, a failed one
    with its error.
    """
    w, work = Warehouse(spark, data_dir), work_dir or new_work_dir(spark, "nightly")
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    error = None
    try:
        sales = IncrementalLoad(spark, f"{work}/sales", w.sales, NAME, keep_changes=False,
                                keep_totals=False)
        night = sales.table.current_version()
        sales.apply(LandedArrivals(spark, f"{work}/sales")(w.landed, night), night)
        sales.table.fold()  # the star's checks read it several times
        customers = merge_customer_files(spark, data_dir, f"{work}/customers")
        star = write_star(sales.current(), customers, w.products, w.branches, w.calendar,
                          f"{work}/star/{night}")
        branch_months(star["fact_sales"], star["dim_date"]).write.parquet(f"{work}/branch_months/{night}")
    except Exception as failure:
        error = str(failure) or type(failure).__name__
        raise
    finally:
        spark.range(1).select(
            F.lit(NAME).alias("name"), F.lit("FAILED" if error else "SUCCEEDED").alias("state"),
            ntz_literal(started).alias("scheduled_time"), utc_now().alias("completed_time"),
            F.lit(error).cast("string").alias("error_message"),
        ).write.mode("append").parquet(f"{work}/runs")
    return spark.read.parquet(f"{work}/branch_months/{night}")
