"""Warehouse tables stored as Parquet files in one folder.

Each table lives at ``<data_dir>/<name>.parquet``.  Reads are lazy: Catalyst
prunes the columns a job selects and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Column names shared by the sales history, staged rows and change log.
SALE_COLUMNS = ["sale_id", "customer_id", "product_id", "branch_id",
                "quantity", "sale_date", "total_amount"]

# Declared types of the sales columns (the typed sales table).
SALE_SCHEMA = ("sale_id bigint, customer_id bigint, product_id bigint, branch_id bigint, "
               "quantity bigint, sale_date date, total_amount decimal(12,2)")

# The eleven tables of the warehouse, in load order.
WAREHOUSE_TABLES = ["shoppers", "products", "branches", "calendar_days", "sale_records",
                    "staged_sales", "landed_lines", "sale_log", "food_menu", "food_orders",
                    "task_runs"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``; None if nothing was written there yet.

    A folder without data files, as an interrupted first write leaves it,
    counts as not written.  Any other failure is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


class Warehouse:
    """Lazy accessors for the warehouse tables in one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._key_totals: dict[str, DataFrame] = {}

    def key_totals(self, key: str) -> DataFrame:
        """Sales totals per non-null ``key`` (see ``operators.rollup.totals_by_key``).

        Served from stored totals when ``store_key_totals`` has written them.
        """
        from ..operators.rollup import totals_by_key
        if key in self._key_totals:
            return self._key_totals[key]
        return totals_by_key(self.sales, key)

    def store_key_totals(self, keys: list[str], folder: str, parallel: int = 4) -> "Warehouse":
        """Compute the per-key sales totals once, write them, and serve them from there.

        The keys' aggregations are independent jobs and are submitted
        together so their scans of the fact overlap.
        """
        from concurrent.futures import ThreadPoolExecutor

        def store(key: str) -> tuple[str, str]:
            path = f"{folder.rstrip('/')}/{key}"
            self.key_totals(key).write.mode("overwrite").parquet(path)
            return key, path

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            written = list(pool.map(store, keys))
        for key, path in written:
            self._key_totals[key] = self.spark.read.parquet(path)
        return self

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def sales(self) -> DataFrame:
        return self.table("sale_records")

    @property
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def branches(self) -> DataFrame:
        return self.table("branches")

    @property
    def calendar(self) -> DataFrame:
        return self.table("calendar_days")

    @property
    def staged(self) -> DataFrame:
        return self.table("staged_sales")

    @property
    def landed(self) -> DataFrame:
        return self.table("landed_lines")

    @property
    def sale_log(self) -> DataFrame:
        return self.table("sale_log")

    @property
    def food_menu(self) -> DataFrame:
        return self.table("food_menu")

    @property
    def food_orders(self) -> DataFrame:
        return self.table("food_orders")

    @property
    def task_runs(self) -> DataFrame:
        return self.table("task_runs")


def sale_columns(df: DataFrame) -> DataFrame:
    """The seven sales columns, in their declared order and types."""
    return df.select(
        F.col("sale_id").cast("bigint"), F.col("customer_id").cast("bigint"),
        F.col("product_id").cast("bigint"), F.col("branch_id").cast("bigint"),
        F.col("quantity").cast("bigint"), F.col("sale_date").cast("date"),
        F.col("total_amount").cast("decimal(12,2)"))
