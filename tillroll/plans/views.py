"""Stored aggregate views over the change-logged sales table, refreshed by deltas.

A stored view keeps, per group, the revenue, the number of rows and the
number of non-null amounts.  A refresh turns the net row changes since the
stored version (the change capture between the two versions) into signed
per-key deltas, joins those few per-key rows to the dimension, and adds them to the
stored groups with a union and a grouping (NULL group values match).  Groups
whose row count falls to zero are dropped, and revenue is NULL when no
non-null amount is left, so the result always equals a full recompute.
Only changed rows reach the dimension join and the stored groups; the
sales table itself is never recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import full_name
from ..operators import changelog as cl
from ..operators.merge import latest_by_key
from ..session import new_work_dir
from ..sources.tables import Warehouse
from ..sources.versions import VersionedTable


def _weighted_totals(counts: DataFrame, weight: str, key: str) -> DataFrame:
    """Per key: row, amount-count and amount totals of rows carrying a multiplicity.

    ``counts`` holds distinct rows with a (possibly negative) count in
    ``weight``; the totals weight each row by it, so a table state or a
    change set is aggregated without expanding its rows.
    """
    w = F.col(weight)
    return (counts.filter((w != 0) & F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(w).alias("_rows"),
        F.sum(F.when(F.col("total_amount").isNotNull(), w).otherwise(0)).alias("_amounts"),
        F.sum(F.col("total_amount") * w).cast("decimal(22,2)").alias("_revenue")))


def _state_totals(log: DataFrame, state: Column, key: str) -> DataFrame:
    """Per-key totals of the table state made of the selected log rows."""
    return _weighted_totals(cl.bag_counts(log, {"_n": state}), "_n", key)


def _change_totals(log: DataFrame, start: int, end: int, key: str) -> DataFrame:
    """Per-key signed totals of the net changes between two main-table versions.

    The deltas come from the net change capture (bag difference of the two
    states), so a logged delete of a row that was not present cannot push a
    group below what a recompute would give.  Only rows that the versions
    in between touch are counted.
    """
    counts = cl.bag_counts(cl.touched_rows(log, start, end),
                           {"_a": cl.main_upto(start), "_b": cl.main_upto(end)})
    return _weighted_totals(counts.withColumn("_net", F.col("_b") - F.col("_a")), "_net", key)


def _groups(per_key: DataFrame, dim: DataFrame, key: str, by: list[str]) -> DataFrame:
    joined = per_key.join(dim.select(key, *[c for c in by if c != key]), key)
    return joined.groupBy(*by).agg(F.sum("_rows").alias("rows"),
                                   F.sum("_amounts").alias("amounts"),
                                   F.sum("_revenue").cast("decimal(22,2)").alias("revenue"))


def refresh(stored: DataFrame, delta: DataFrame, by: list[str]) -> DataFrame:
    """Add per-group deltas to stored groups; drop emptied groups."""
    both = stored.select(*by, "rows", "amounts", "revenue").unionByName(
        delta.select(*by, "rows", "amounts", "revenue"))
    summed = both.groupBy(*by).agg(F.sum("rows").alias("rows"),
                                   F.sum("amounts").alias("amounts"),
                                   F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    return summed.filter(F.col("rows") > 0).withColumn(
        "revenue", F.when(F.col("amounts") > 0, F.col("revenue")))


def stored_view(spark: SparkSession, log: DataFrame, dim: DataFrame, key: str, by: list[str],
                stored_at: int, refresh_to: int, label: str) -> DataFrame:
    """Store the grouped view at ``stored_at``, refresh it to ``refresh_to``, return it."""
    table = VersionedTable(spark, new_work_dir(spark, label))
    initial = _groups(_state_totals(log, cl.main_upto(stored_at), key), dim, key, by)
    table.commit(initial.select(*by, "rows", "amounts", "revenue"), stored_at, "CREATE")
    delta = _groups(_change_totals(log, stored_at, refresh_to, key), dim, key, by)
    table.commit(refresh(table.read(stored_at), delta, by), refresh_to, "REFRESH")
    return table.read(refresh_to)


def materialized_branch_revenue(spark: SparkSession, data_dir: str, stored_at: int = 300,
                                refresh_to: int = 360) -> DataFrame:
    """Branch revenue stored at one version and refreshed from later changes."""
    w = Warehouse(spark, data_dir)
    by = ["branch_id", "branch_name", "state"]
    view = stored_view(spark, w.sale_log, w.branches.select(*by), "branch_id", by,
                       stored_at, refresh_to, "branch-revenue-view")
    return view.select(*by, "revenue", F.col("rows").cast("bigint").alias("sale_rows"))


MATERIALIZED_BRANCH_REVENUE_SQL = """
WITH c AS (
  SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
         greatest(sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE 0 END)
                - sum(CASE WHEN change_action = 'DELETE' THEN 1 ELSE 0 END), 0) AS n
  FROM sale_log WHERE clone_name IS NULL AND version <= 360 GROUP BY ALL),
s AS (SELECT c.* FROM c, range(n::BIGINT))
SELECT b.branch_id, b.branch_name, b.state, sum(s.total_amount) AS revenue,
       count(*) AS sale_rows
FROM s JOIN branches b ON s.branch_id = b.branch_id
GROUP BY 1, 2, 3
"""


def materialized_top_customers(spark: SparkSession, data_dir: str, stored_at: int = 300,
                               refresh_to: int = 360) -> DataFrame:
    """Customer totals stored at one version and refreshed; readers take the top three."""
    w = Warehouse(spark, data_dir)
    by = ["customer_id", "customer_name"]
    dim = w.shoppers.select("customer_id", full_name().alias("customer_name"))
    view = stored_view(spark, w.sale_log, dim, "customer_id", by, stored_at, refresh_to,
                       "top-customers-view")
    return view.select(*by, F.col("revenue").alias("total_spent"))


MATERIALIZED_TOP_CUSTOMERS_SQL = """
WITH c AS (
  SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
         greatest(sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE 0 END)
                - sum(CASE WHEN change_action = 'DELETE' THEN 1 ELSE 0 END), 0) AS n
  FROM sale_log WHERE clone_name IS NULL AND version <= 360 GROUP BY ALL),
s AS (SELECT c.* FROM c, range(n::BIGINT))
SELECT x.customer_id, x.first_name || ' ' || x.last_name AS customer_name,
       sum(s.total_amount) AS total_spent
FROM s JOIN shoppers x ON s.customer_id = x.customer_id
GROUP BY 1, 2
"""


def _members(shoppers: DataFrame) -> DataFrame:
    """Membership and state of every customer, from the row updated last."""
    rows = shoppers.select("customer_id", "updated_at", "membership", "state")
    return latest_by_key(rows, "customer_id", ["updated_at", "membership", "state"], []).drop("updated_at")


def _member_groups(totals: DataFrame, members: DataFrame, sign: int) -> DataFrame:
    """What the customers' totals add to (or take from) the groups that the customers are in."""
    return (totals.where("_rows > 0").join(members, "customer_id").groupBy("membership", "state")
            .agg((sign * F.count("*")).alias("customers"), (sign * F.sum("_rows")).alias("rows"),
                 (sign * F.sum("_amounts")).alias("amounts"),
                 (sign * F.sum("_revenue")).cast("decimal(22,2)").alias("revenue")))


def _summed(frames: list[DataFrame], by: list[str], totals: list[str]) -> DataFrame:
    """Rows added up by ``by``; a NULL counts as nothing."""
    both = frames[0].select(*by, *totals)
    for frame in frames[1:]:
        both = both.unionByName(frame.select(*by, *totals))
    kept = {f.name: f.dataType for f in frames[0].schema if f.name in totals}
    return both.groupBy(*by).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kept[c]).alias(c) for c in totals])


def refresh_membership_revenue(stored: DataFrame, totals: DataFrame, changes: DataFrame,
                               before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The groups and the customers' totals after changes of both sales and customers.

    ``totals`` and ``changes`` are sums per customer, ``before`` and ``after``
    the customers' groups.  Only customers with changed sales or another group
    are touched: all that they had is taken from their old group, and what
    they have now is added to the new one.
    """
    new_totals = _summed([totals, changes], ["customer_id"], ["_rows", "_amounts", "_revenue"])
    moved = (before.select("customer_id", F.struct("membership", "state").alias("old"))
             .join(after.select("customer_id", F.struct("membership", "state").alias("new")),
                   "customer_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))))
    touched = changes.select("customer_id").union(moved.select("customer_id")).distinct()
    only = lambda df: df.join(touched, "customer_id", "left_semi")
    groups = _summed([stored, _member_groups(only(totals), before, -1),
                      _member_groups(only(new_totals), after, 1)],
                     ["membership", "state"], ["customers", "rows", "amounts", "revenue"])
    return groups.where("rows > 0"), new_totals.where("_rows > 0")


def materialized_membership_revenue(spark: SparkSession, data_dir: str, stored_at: int = 100,
                                    refresh_to: int = 360, customers_until: str = "2025-09-09") -> DataFrame:
    """Revenue per membership and customer state, kept current as sales and customers change.

    The view is stored at one version with the customers known by then, and
    refreshed with the later sales and customer rows.
    """
    w, work = Warehouse(spark, data_dir), new_work_dir(spark, "membership-view")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    before = stored(_members(w.shoppers.where(F.col("updated_at") < F.lit(customers_until).cast("timestamp_ntz"))),
                    "members_before")
    totals = stored(_state_totals(w.sale_log, cl.main_upto(stored_at), "customer_id"), "totals_before")
    view = stored(_member_groups(totals, before, 1), "view_before")
    changes = stored(_change_totals(w.sale_log, stored_at, refresh_to, "customer_id"), "changes")
    groups, totals = refresh_membership_revenue(view, totals, changes, before,
                                                stored(_members(w.shoppers), "members"))
    stored(totals, "totals")
    return stored(groups, "view").select(
        "membership", "state", F.col("customers").cast("bigint"), F.col("rows").cast("bigint").alias("sale_rows"),
        F.when(F.col("amounts") > 0, F.col("revenue")).alias("revenue"))


MATERIALIZED_MEMBERSHIP_REVENUE_SQL = """
WITH c AS (
  SELECT sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount,
         greatest(sum(CASE WHEN change_action = 'INSERT' THEN 1 ELSE 0 END)
                - sum(CASE WHEN change_action = 'DELETE' THEN 1 ELSE 0 END), 0) AS n
  FROM sale_log WHERE clone_name IS NULL AND version <= 360 GROUP BY ALL),
s AS (SELECT c.* FROM c, range(n::BIGINT)),
m AS (SELECT customer_id, membership, state FROM shoppers
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC,
                                 membership DESC NULLS LAST, state DESC NULLS LAST) = 1)
SELECT membership, state, count(DISTINCT customer_id) AS customers, count(*) AS sale_rows,
       sum(total_amount) AS revenue
FROM s JOIN m USING (customer_id) GROUP BY 1, 2
"""
