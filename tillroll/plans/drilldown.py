"""Sales figures at every level of the branch and calendar hierarchies, and their restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import Warehouse
from .upserts import MERGE_STAGED_SALES_SQL, merge_staged_sales

PLACE = ["region", "state", "city", "branch_id"]
TIME = ["year", "quarter", "month"]
PLACE_LEVELS = ["all", "region", "state", "city", "branch"]
TIME_LEVELS = ["all", "year", "quarter", "month"]


def _at_all_levels(leaves: DataFrame, *figures) -> DataFrame:
    """``figures`` of ``leaves`` for every place level crossed with every time level."""
    sets = [PLACE[:p] + TIME[:t] for p in range(len(PLACE) + 1) for t in range(len(TIME) + 1)]

    def level(columns: list[str], names: list[str]):
        used = sum((1 - F.grouping(c) for c in columns), F.lit(0))
        return F.element_at(F.array(*map(F.lit, names)), (used + 1).cast("int"))

    return leaves.groupingSets([[F.col(c) for c in s] for s in sets], *PLACE, *TIME).agg(
        level(PLACE, PLACE_LEVELS).alias("place_level"),
        level(TIME, TIME_LEVELS).alias("time_level"), *figures)


def sales_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, units and revenue at every place level crossed with every time level.

    Only figures per branch and month are rolled up, never the sales
    themselves.  Invoices are distinct sale ids: an id seen in one branch and
    month adds up like any other figure, and just the ids that occur in several
    are counted anew at each level.
    """
    w = Warehouse(spark, data_dir)
    joined = (w.sales.join(w.branches.select(*PLACE), "branch_id")
              .join(w.calendar.select(F.col("date").alias("sale_date"), *TIME), "sale_date"))
    leaf = F.struct(*PLACE, *TIME)
    path = f"{new_work_dir(spark, 'drilldown')}/invoices"
    (joined.groupBy("sale_id").agg(F.min(leaf).alias("leaf"), F.max(leaf).alias("last"))
     .select("sale_id", "leaf", (F.col("leaf") != F.col("last")).alias("spread"))
     .write.parquet(path))
    invoices = spark.read.parquet(path)

    sums = joined.groupBy(*PLACE, *TIME).agg(
        F.lit(0).cast("bigint").alias("invoices"), F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"))
    single = (invoices.where("not spread").groupBy("leaf").agg(F.count("*").alias("invoices"))
              .select("leaf.*", "invoices", F.lit(None).cast("bigint").alias("units"),
                      F.lit(None).cast("decimal(22,2)").alias("revenue")))
    figures = _at_all_levels(sums.unionByName(single), F.sum("invoices").alias("invoices"),
                             F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    spread = joined.join(invoices.where("spread").select("sale_id"), "sale_id", "left_semi")
    again = _at_all_levels(spread.select("sale_id", *PLACE, *TIME).distinct(),
                           F.countDistinct("sale_id").alias("invoices"),
                           F.lit(None).cast("bigint").alias("units"),
                           F.lit(None).cast("decimal(32,2)").alias("revenue"))
    return (figures.unionByName(again).groupBy("place_level", "time_level", *PLACE, *TIME)
            .agg(F.sum("invoices").alias("invoices"), F.sum("units").alias("units"),
                 F.sum("revenue").cast("decimal(22,2)").alias("revenue")))


SALES_DRILLDOWN_SQL = """
SELECT ['all', 'region', 'state', 'city', 'branch'][5 - grouping(b.region) - grouping(b.state)
         - grouping(b.city) - grouping(b.branch_id)] AS place_level,
       ['all', 'year', 'quarter', 'month'][4 - grouping(d.year) - grouping(d.quarter)
         - grouping(d.month)] AS time_level,
       b.region, b.state, b.city, b.branch_id, d.year, d.quarter, d.month,
       count(DISTINCT s.sale_id) AS invoices, sum(s.quantity)::BIGINT AS units,
       sum(s.total_amount)::DECIMAL(22,2) AS revenue
FROM sale_records s JOIN branches b ON s.branch_id = b.branch_id
JOIN calendar_days d ON s.sale_date = d.date
GROUP BY ROLLUP (b.region, b.state, b.city, b.branch_id), ROLLUP (d.year, d.quarter, d.month)
"""


def restated_branch_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly branch figures that change once the staged sales are merged.

    Both states of the history are summed per month and branch on the
    executors that read them, so only one row per group is shuffled.
    """
    before = Warehouse(spark, data_dir).sales
    columns = ["branch_id", "sale_date", "quantity", "total_amount"]
    sides = (before.select(*columns, F.lit(False).alias("merged"))
             .unionByName(merge_staged_sales(spark, data_dir)
                          .select(*columns, F.lit(True).alias("merged"))))
    old, new = ~F.col("merged"), F.col("merged")
    total = lambda side, column: F.sum(F.when(side, F.col(column)))
    return (sides.groupBy(F.trunc("sale_date", "month").alias("month_start"), "branch_id")
            .agg(total(old, "quantity").alias("units_before"),
                 total(new, "quantity").alias("units_after"),
                 total(old, "total_amount").cast("decimal(22,2)").alias("revenue_before"),
                 total(new, "total_amount").cast("decimal(22,2)").alias("revenue_after"))
            .where("not (units_before <=> units_after and revenue_before <=> revenue_after)"))


RESTATED_BRANCH_MONTHS_SQL = f"""
WITH merged AS ({MERGE_STAGED_SALES_SQL}),
g AS (SELECT date_trunc('month', sale_date)::DATE AS month_start, branch_id, side,
             sum(quantity)::BIGINT AS units, sum(total_amount)::DECIMAL(22,2) AS revenue
      FROM (SELECT sale_date, branch_id, quantity, total_amount, 0 AS side FROM sale_records
            UNION ALL SELECT sale_date, branch_id, quantity, total_amount, 1 FROM merged)
      GROUP BY ALL)
SELECT coalesce(b.month_start, a.month_start) AS month_start,
       coalesce(b.branch_id, a.branch_id) AS branch_id, b.units AS units_before,
       a.units AS units_after, b.revenue AS revenue_before, a.revenue AS revenue_after
FROM (SELECT * FROM g WHERE side = 0) b FULL JOIN (SELECT * FROM g WHERE side = 1) a
  ON coalesce(a.month_start, DATE '0001-01-01') = coalesce(b.month_start, DATE '0001-01-01')
 AND coalesce(a.branch_id, -1) = coalesce(b.branch_id, -1)
WHERE a.units IS DISTINCT FROM b.units OR a.revenue IS DISTINCT FROM b.revenue
"""
