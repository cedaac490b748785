"""Monitoring of scheduled load and refresh tasks from their run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Warehouse

RUN_COLUMNS = ["run_id", "task_name", "state", "scheduled_time", "completed_time",
               "error_message"]


def run_history(runs: DataFrame, name_prefix: str) -> DataFrame:
    """Runs of the tasks whose name starts with ``name_prefix``, newest first.

    ``startswith`` on the bare column is pushed into the Parquet scan.
    """
    return (runs.filter(F.col("task_name").startswith(name_prefix)).select(*RUN_COLUMNS)
                .orderBy(F.col("scheduled_time").desc(), F.col("run_id").desc()))


def load_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of the daily sales load tasks, with state, times and error."""
    return run_history(Warehouse(spark, data_dir).task_runs, "daily_sales_load_")


LOAD_RUN_HISTORY_SQL = """
SELECT run_id, task_name, state, scheduled_time, completed_time, error_message
FROM task_runs WHERE starts_with(task_name, 'daily_sales_load_')
"""


def failure_summary(runs: DataFrame) -> DataFrame:
    """Per task: runs, successes, failures, last success and the latest error."""
    ok = F.col("state") == "SUCCEEDED"
    failed = F.col("state") == "FAILED"
    return runs.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("succeeded"),
        F.sum(F.when(failed, 1).otherwise(0)).cast("bigint").alias("failed"),
        F.max(F.when(ok, F.col("completed_time"))).alias("last_success"),
        F.max_by(F.when(failed, F.col("error_message")),
                 F.when(failed, F.struct("scheduled_time", "run_id"))).alias("last_error"))


def task_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task name: run, success and failure counts, last success, latest error."""
    return failure_summary(Warehouse(spark, data_dir).task_runs)


TASK_FAILURE_SUMMARY_SQL = """
SELECT task_name, count(*) AS runs,
       sum(CASE WHEN state = 'SUCCEEDED' THEN 1 ELSE 0 END)::BIGINT AS succeeded,
       sum(CASE WHEN state = 'FAILED' THEN 1 ELSE 0 END)::BIGINT AS failed,
       max(CASE WHEN state = 'SUCCEEDED' THEN completed_time END) AS last_success,
       (SELECT f.error_message FROM task_runs f
        WHERE f.task_name = t.task_name AND f.state = 'FAILED'
        ORDER BY f.scheduled_time DESC, f.run_id DESC LIMIT 1) AS last_error
FROM task_runs t GROUP BY task_name
"""
