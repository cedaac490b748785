"""The incremental-warehouse session: one day's run of every history operation, in order.

1. history load: new landed sales files (default copy rules) appended to the
   sales history as a new version, bad lines quarantined;
2. staging: staged rows, one per (file_name, line_no), checked per file;
3. merge: staged rows upserted into the history (new version);
4. change read: net row changes of the merge, with update flags;
5. validation: repeated sale ids and unknown customers and products;
6. delete: rows with zero or negative quantity removed (new version);
7. recovery: the deleted rows restored (new version);
8. clone: a test clone of the recovered version takes one hand-written sale,
   while the main table stays as it was;
9. log recovery: the rows that the change log's latest delete removed, put back
   into the table that the log describes;
10. log clone: the test clone's own current table, from the same log;
11. scheduled task: the daily load carries out every run that is due (new
   version), and the task run history is summarised.

Every table version and intermediate result is written to the run's work
folder, and each step reads the previous step's written output, so a lost
executor never recomputes the day from the raw files.  The result is one
row per step with the table version it produced and the row counts it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changelog import compare_states
from ..operators.keys import duplicate_keys, orphans
from ..operators.merge import literal_rows
from ..session import new_work_dir
from ..sources.stage import LINE_COLUMNS, SALES_CSV
from ..sources.tables import SALE_COLUMNS, Warehouse, sale_columns
from ..sources.versions import VersionedTable
from .history import TEST_SALE, clone_state, restore_deleted
from .loading import new_files_load
from .quality import file_checks
from .scheduled_loads import run_due_loads
from .tasks import failure_summary
from .upserts import staged_replacements

STEP_SCHEMA = ("step_no bigint, step string, table_version bigint, table_rows bigint, "
               "detail string, detail_rows bigint")


def incremental_warehouse_session(spark: SparkSession, data_dir: str,
                                  work_dir: str | None = None) -> DataFrame:
    """Run the whole incremental-warehouse day and return one row per step."""
    w = Warehouse(spark, data_dir)
    work = work_dir or new_work_dir(spark, "warehouse-day")
    history = w.sales.select(*SALE_COLUMNS)
    sales = VersionedTable(spark, f"{work}/sales", base=history)
    steps = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def step(name: str, version: int, detail: str, detail_rows: int) -> None:
        steps.append((len(steps) + 1, name, version, sales.read(version).count(), detail,
                      detail_rows))

    # 1. history load
    load = new_files_load(spark, w.landed.select(*LINE_COLUMNS), SALES_CSV, f"{work}/load")
    bad = load.quarantine().count()
    v = sales.append(sale_columns(load.good()), operation="COPY")
    load.record()
    step("history_load", v, "quarantined_lines", bad)

    # 2. staging
    staging = keep("staging", w.staged.dropDuplicates(["file_name", "line_no"]))
    checks = keep("staging_checks",
                  file_checks(staging, sales.read(v), w.shoppers, w.products, w.branches))
    step("staging", v, "staged_files", checks.count())

    # 3. merge
    before_merge = v
    v = sales.merge(staged_replacements(sales.read(v), staging), "sale_id")
    sales.fold()  # all later steps read this version
    step("merge", v, "staged_rows", staging.count())

    # 4. change read: only sales with a staged id, or without an id, can differ
    ids = staging.select("sale_id").distinct()
    touched = lambda version: sales.read(version).join(ids, "sale_id", "left_semi").unionByName(
        sales.read(version).where("sale_id is null"))
    changes = keep("changes", compare_states(touched(before_merge), touched(v)))
    inserted = changes.filter(F.col("change_action") == "INSERT").count()
    step("change_read", v, "inserted_rows", inserted)

    # 5. validation
    current = sales.read(v)
    dupes = keep("duplicate_sale_ids", duplicate_keys(current, "sale_id")).count()
    missing = keep("missing_customers",
                   orphans(current.select("sale_id", "customer_id"), w.shoppers,
                           "customer_id")).count()
    invalid = keep("invalid_products",
                   orphans(current.select("sale_id", "product_id"), w.products,
                           "product_id")).count()
    step("validation", v, "duplicate_ids/missing_customers/invalid_products",
         dupes + missing + invalid)

    # 6. delete
    deleted = keep("deleted_rows", sales.read(v).where("quantity <= 0"))
    v = sales.delete("quantity <= 0")
    step("delete", v, "deleted_rows", deleted.count())

    # 7. recovery
    v = sales.append(deleted, operation="RESTORE")
    step("recovery", v, "restored_rows", deleted.count())

    # 8. clone: a pointer to the recovered version plus the clone's own rows
    clone_rows = f"{work}/qa_clone_rows"
    literal_rows(spark, [TEST_SALE], sales.read(v)).write.mode("append").parquet(clone_rows)
    clone = sales.read(v).unionByName(spark.read.parquet(clone_rows))
    step("clone", v, "clone_rows", clone.count())

    # 9. and 10. what the change log remembers
    step("log_recovery", v, "rows_after_restore",
         keep("log_recovered", restore_deleted(spark, data_dir)).count())
    step("log_clone", v, "clone_rows", keep("log_clone", clone_state(spark, data_dir)).count())

    # 11. scheduled task: continues this table; runs that are done are not repeated
    runs = run_due_loads(spark, history, w.staged, work)
    sales = VersionedTable(spark, f"{work}/sales", base=history)
    keep("task_summary", failure_summary(w.task_runs))
    step("scheduled_task", sales.current_version(), "runs_done", runs.count())

    return spark.createDataFrame(steps, STEP_SCHEMA)
