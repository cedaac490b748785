"""Table history kept as a change log of inserted and deleted rows.

A change log holds, for every committed statement (``version``), one row per
row inserted into or deleted from the table, with ``change_action`` INSERT
or DELETE.  The table at version v is the bag of INSERT rows up to v minus
the bag of DELETE rows up to v.  A clone is a fork version of the main table
plus the clone's own log rows, so it never copies base data and neither side
sees the other's later writes.

All questions reduce to one grouping on the row's columns (NULLs compare
equal when grouping) with conditional signed counts, which Spark runs as a
partial aggregation: every executor pre-counts its rows and only distinct
rows with their counts are shuffled.  Rows are re-expanded to their
multiplicity with ``explode`` only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import SALE_COLUMNS
from .joins import split_join

LOG_COLUMNS = ["version", "committed_at", "operation", "clone_name", "fork_version",
               "change_action"] + SALE_COLUMNS


def is_main() -> Column:
    return F.col("clone_name").isNull()


def is_insert() -> Column:
    return F.col("change_action") == "INSERT"


def is_delete() -> Column:
    return F.col("change_action") == "DELETE"


def main_upto(version: int, inclusive: bool = True) -> Column:
    v = F.col("version")
    return is_main() & ((v <= version) if inclusive else (v < version))


def clone_rows(clone: str) -> Column:
    return F.col("clone_name") == F.lit(clone)


def bag_counts(log: DataFrame, states: dict[str, Column],
               columns: list[str] = SALE_COLUMNS) -> DataFrame:
    """Multiplicity of every distinct row in several table states at once.

    ``states`` maps an output column name to the condition selecting the log
    rows that make up that state; the state's count of a row is
    max(0, inserts - deletes).  Rows absent from every state are dropped.
    """
    aggs = []
    for name, cond in states.items():
        ins = F.sum(F.when(cond & is_insert(), 1).otherwise(0))
        dels = F.sum(F.when(cond & is_delete(), 1).otherwise(0))
        aggs.append(F.greatest(ins - dels, F.lit(0)).cast("bigint").alias(name))
    any_cond = None
    for cond in states.values():
        any_cond = cond if any_cond is None else (any_cond | cond)
    counts = log.filter(any_cond).groupBy(*columns).agg(*aggs)
    keep = None
    for name in states:
        c = F.col(name) > 0
        keep = c if keep is None else (keep | c)
    return counts.filter(keep)


def expand(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (rows with a count <= 0 vanish)."""
    return (df.filter(F.col(count_col) > 0)
              .withColumn("_copy", F.explode(F.array_repeat(F.lit(0),
                                                            F.col(count_col).cast("int"))))
              .drop("_copy", count_col))


def state(log: DataFrame, cond: Column, columns: list[str] = SALE_COLUMNS) -> DataFrame:
    """The table (a bag) made of the log rows selected by ``cond``."""
    return expand(bag_counts(log, {"_n": cond}, columns), "_n").select(*columns)


def diff(log: DataFrame, before: Column, after: Column,
         columns: list[str] = SALE_COLUMNS) -> DataFrame:
    """Net row changes from state ``before`` to state ``after``.

    Rows of after minus before come out as INSERT, rows of before minus after
    as DELETE, each with its multiplicity.  ``is_update`` is true when the
    row's non-null sale_id has both an INSERT and a DELETE row in the result.
    """
    counts = bag_counts(log, {"_a": before, "_b": after}, columns)
    net = counts.select(*columns, (F.col("_b") - F.col("_a")).alias("_net")) \
                .filter(F.col("_net") != 0)
    return net_to_changes(net, columns)


def compare_states(before: DataFrame, after: DataFrame,
                   columns: list[str] = SALE_COLUMNS) -> DataFrame:
    """Net row changes between two table versions given as DataFrames (bags)."""
    signed = (before.select(*columns, F.lit(-1).alias("_s"))
                    .unionByName(after.select(*columns, F.lit(1).alias("_s"))))
    net = (signed.groupBy(*columns).agg(F.sum("_s").alias("_net"))
                 .filter(F.col("_net") != 0))
    return net_to_changes(net, columns)


def rows_touched_by(log: DataFrame, changed: Column, within: Column,
                    columns: list[str] = SALE_COLUMNS) -> DataFrame:
    """Log rows selected by ``within`` whose row also occurs in the ``changed`` log rows.

    A row that no ``changed`` log row inserts or deletes has the same count
    in the states being compared, so a comparison only needs the others.
    Candidates are found by a hash of the row, so only one number per changed
    row meets the log; while those are few, Spark broadcasts them and the log
    is not shuffled.  A hash collision only adds a row whose count difference
    is zero.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in columns])
    hashes = log.filter(changed).select(row_hash.alias("_h")).distinct()
    return (log.filter(within).withColumn("_h", row_hash)
               .join(hashes, "_h", "left_semi").drop("_h"))


def touched_rows(log: DataFrame, start: int, end: int,
                 columns: list[str] = SALE_COLUMNS) -> DataFrame:
    """Main-table log rows up to ``end`` for rows that also appear in (start, end]."""
    version = F.col("version")
    changed = is_main() & (version > start) & (version <= end)
    return rows_touched_by(log, changed, main_upto(end), columns)


def interval_diff(log: DataFrame, start: int, end: int,
                  columns: list[str] = SALE_COLUMNS) -> DataFrame:
    """Net row changes of the main table from version ``start`` to ``end``."""
    return diff(touched_rows(log, start, end, columns), main_upto(start), main_upto(end), columns)


def net_to_changes(net: DataFrame, columns: list[str] = SALE_COLUMNS) -> DataFrame:
    """Turn signed row counts (``_net``) into INSERT/DELETE rows with ``is_update``."""
    flags = (net.filter(F.col("sale_id").isNotNull()).groupBy("sale_id")
                .agg(F.max(F.col("_net") > 0).alias("_has_ins"),
                     F.max(F.col("_net") < 0).alias("_has_del")))
    flagged = split_join(net, flags, "sale_id", "left", hot={}).select(
        *columns, "_net",
        F.coalesce(F.col("_has_ins") & F.col("_has_del"), F.lit(False)).alias("is_update"))
    changes = flagged.select(
        *columns,
        F.when(F.col("_net") > 0, F.lit("INSERT")).otherwise(F.lit("DELETE"))
         .alias("change_action"),
        "is_update", F.abs(F.col("_net")).alias("_n"))
    return expand(changes, "_n").select(*columns, "change_action", "is_update")


def fork_version(log: DataFrame, clone: str) -> int | None:
    """The main-table version a clone was forked from (one scalar)."""
    return log.filter(clone_rows(clone)).agg(F.max("fork_version")).first()[0]


def clone_state_cond(clone: str, fork: int) -> Column:
    """Log rows that make up a clone: main up to the fork, plus the clone's own."""
    return main_upto(fork) | clone_rows(clone)
