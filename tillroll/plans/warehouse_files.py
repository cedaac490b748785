"""First load of the whole warehouse from delivered CSV files.

``load_files`` reads the files of each table under its declared layout,
writes the good records as the typed table and the others to a quarantine.
``profile_column`` then checks every loaded column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import split_join
from ..session import new_work_dir
from ..sources.stage import CsvSpec, Field, read_csv_records

KINDS = {"n": "bigint", "d": "date", "t": "timestamp", "m": "money", "a": "amount"}


def layout(table: str, columns: str) -> CsvSpec:
    """A table's file layout from ``name:kind`` words; a number is a text's greatest length."""
    pairs = [word.split(":") for word in columns.split()]
    return CsvSpec(f"{table}/", tuple(
        Field(name, KINDS[kind]) if kind in KINDS else Field(name, "text", int(kind))
        for name, kind in pairs))


# Kinds: n integer, d date, t timestamp, m money, a amount; a number is the length of a text.
LAYOUTS = {table: layout(table, columns) for table, columns in {
    "shoppers": "customer_id:n first_name:50 last_name:50 email:100 phone:20 address:100 "
                "city:100 state:100 membership:100 updated_at:t",
    "products": "product_id:n product_name:100 category:100 brand:100 price:m",
    "branches": "branch_id:n branch_name:100 city:50 state:50 region:50 manager_name:100",
    "calendar_days": "date_id:n date:d day:n day_name:20 week_no:n month:20 quarter:10 year:n "
                     "is_weekend:10",
    "sale_records": "sale_id:n customer_id:n product_id:n branch_id:n quantity:n sale_date:d "
                    "total_amount:m",
    "food_menu": "food_id:n name:100 price:m category:50 availability:20",
    "food_orders": "order_id:n customer_id:n food_id:n quantity:n order_date:t status:30 "
                   "total_amount:m",
}.items()}


def load_files(spark: SparkSession, files_dir: str, work_dir: str,
               layouts: dict[str, CsvSpec] = LAYOUTS, joined: bool = False) -> dict[str, DataFrame]:
    """Load ``<files_dir>/<table>/*.csv`` of each layout; return the typed tables.

    The files are parsed once.  Tables, with the line of each record, are written
    to ``<work_dir>/tables``, rejected records with their file and line to
    ``<work_dir>/quarantine``.  With ``joined`` a table's files are parts of one.
    """
    tables = {}
    for name, spec in layouts.items():
        parsed = f"{work_dir}/parsed/{name}"
        (read_csv_records(spark, f"{files_dir}/{name}", spec, joined)
         .withColumn("line", F.when(~F.col("_good"), F.col("line")))
         .write.mode("overwrite").parquet(parsed))
        records = spark.read.parquet(parsed)
        (records.filter(~F.col("_good")).select("file_name", "modified_at", "line_no", "line")
         .write.mode("overwrite").parquet(f"{work_dir}/quarantine/{name}"))
        (records.filter("_good").select("line_no", *spec.names)
         .write.mode("overwrite").parquet(f"{work_dir}/tables/{name}"))
        tables[name] = spark.read.parquet(f"{work_dir}/tables/{name}")
    return tables


def _as_text(value: Column, kind: str) -> Column:
    if kind == "timestamp":
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return value.cast("string")


def profile_column(table_name: str, table: DataFrame, field: Field) -> DataFrame:
    """Rows, missing and distinct values, smallest and greatest value as text, in one row.

    Only this column is read and shuffled, each distinct value once per task.
    """
    value = F.col(field.name)
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return table.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.lit(table_name).alias("table_name"), F.lit(field.name).alias("column_name"),
        total(F.col("_n")).alias("rows_loaded"),
        total(F.when(value.isNull(), F.col("_n"))).alias("null_values"),
        F.count(value).alias("distinct_values"),
        _as_text(F.min(value), field.kind).alias("smallest"),
        _as_text(F.max(value), field.kind).alias("greatest"))


def load_warehouse_files(spark: SparkSession, files_dir: str,
                         work_dir: str | None = None) -> DataFrame:
    """Load all tables of the warehouse from CSV files and profile every loaded column."""
    tables = load_files(spark, files_dir, work_dir or new_work_dir(spark, "first-load"))
    return reduce(DataFrame.unionByName,
                  [profile_column(name, table, field) for name, table in tables.items()
                   for field in LAYOUTS[name].fields])


# The star schema's own files: sales carry the key of their day, customers one full name.
STAR_LAYOUTS = {
    "customers": layout("customers", "customer_id:n customer_name:100 city:100 state:100 membership:100"),
    "products": LAYOUTS["products"], "branches": LAYOUTS["branches"], "dates": LAYOUTS["calendar_days"],
    "sales": layout("sales", "sale_id:n customer_id:n product_id:n branch_id:n date_id:n quantity:n "
                             "total_amount:a"),
}


def load_star_files(spark: SparkSession, files_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the five files of the star schema; return every sale with its date and customer name.

    Each file is a folder of parts, which make it up in the order of their names.  A sale keeps its line number.  Its date is that of its ``date_id`` in the
    loaded calendar; of several names that a customer has been loaded with, the
    first in order counts.  Sales without a known day or customer stay.
    """
    work = work_dir or new_work_dir(spark, "star-files")
    tables = load_files(spark, files_dir, work, STAR_LAYOUTS, joined=True)
    names = tables["customers"].groupBy("customer_id").agg(F.min("customer_name").alias("customer_name"))
    days = tables["dates"].groupBy("date_id").agg(F.min("date").alias("sale_date"))
    (split_join(tables["sales"], names, "customer_id", "left").join(days, "date_id", "left")
     .select("line_no", *STAR_LAYOUTS["sales"].names, "sale_date", "customer_name")
     .write.parquet(f"{work}/fact_sales"))
    return spark.read.parquet(f"{work}/fact_sales")
