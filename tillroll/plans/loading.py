"""Loading landed CSV deliveries into typed tables.

Every load parses the stage's record lines once (see ``sources.stage``),
writes the parsed records with their good/bad flag to the job's work
folder, and derives everything else from that written table: the typed rows
appended to the target table, the quarantine of bad lines (kept verbatim
with file and line number), and per-delivery load counts.  Writing the
parsed records once cuts the lineage back to the raw lines, so a lost
executor re-reads Parquet instead of re-parsing text, and the several
outputs do not each re-run the parser.

Copy modes:

* strict: a delivery with any bad record loads nothing;
* continue: good records load, bad ones are quarantined;
* skip-loaded (the default copy): byte-identical re-landings of a file
  already loaded are skipped, using a ledger of loaded deliveries;
* force: every delivery loads again, so repeated deliveries repeat rows.

A load writes below its own id.  Default-copy loads count as done once their
deliveries are in the ledger under that id; what an interrupted load left
behind is never read, and its deliveries are loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.stage import (CUSTOMERS_CSV, LINE_COLUMNS, SALES_CSV,
                             CsvSpec, deliveries,
                             first_landings, parse_records, read_csv_records,
                             read_stage_files)
from ..sources.tables import Warehouse, read_if_written, sale_columns
from ..sources.versions import VersionedTable

DELIVERY = ["file_name", "modified_at"]


def new_load_id() -> str:
    return f"load-{uuid.uuid4().hex}"


class StageLoad:
    """One load run: parsed records of a stage, written once, plus the outputs."""

    def __init__(self, spark: SparkSession, lines: DataFrame, spec: CsvSpec, work_dir: str,
                 chosen: DataFrame | None = None, load_id: str | None = None):
        """``chosen`` (optional) limits the load to those deliveries before parsing."""
        self.spark = spark
        self.spec = spec
        self.work = work_dir
        self.chosen = chosen
        self.load_id = load_id or new_load_id()
        self.lines = lines.filter(F.col("file_name").startswith(spec.prefix))
        to_parse = self.lines if chosen is None else self.lines.join(
            chosen.select(*DELIVERY), DELIVERY, "left_semi")
        path = f"{work_dir}/{self.load_id}/parsed"
        parse_records(to_parse, spec).write.parquet(path)
        self.parsed = spark.read.parquet(path)

    def only(self, chosen: DataFrame) -> DataFrame:
        """Parsed records of the chosen deliveries."""
        return self.parsed.join(chosen.select(*DELIVERY), DELIVERY, "left_semi")

    def good(self, records: DataFrame | None = None) -> DataFrame:
        r = self.parsed if records is None else records
        return r.filter(F.col("_good"))

    def quarantine(self, records: DataFrame | None = None) -> DataFrame:
        """Write bad lines verbatim to the quarantine table and return it."""
        r = self.parsed if records is None else records
        return self.append(r.filter(~F.col("_good")).select(*LINE_COLUMNS), "quarantine")

    def append(self, rows: DataFrame, table: str) -> DataFrame:
        """Append typed rows to a table of the work folder and return the table."""
        path = f"{self.work}/{table}"
        rows.write.parquet(f"{path}/load_id={self.load_id}")
        return self.spark.read.parquet(path).drop("load_id")

    def record(self) -> None:
        """Add the chosen deliveries to the ledger: from now on this load counts as done."""
        (self.chosen.withColumn("load_id", F.lit(self.load_id))
         .write.mode("append").parquet(f"{self.work}/ledger"))

    def recorded(self, table: str) -> DataFrame:
        """Rows of a table of the work folder from all loads in the ledger."""
        done = self.spark.read.parquet(f"{self.work}/ledger").select("load_id").distinct()
        return (self.spark.read.parquet(f"{self.work}/{table}")
                .join(done, "load_id", "left_semi").drop("load_id"))

    def counts(self, records: DataFrame | None = None,
               chosen: DataFrame | None = None) -> DataFrame:
        """Per delivery: records parsed, loaded and rejected (header-only files give zeros)."""
        r = self.parsed if records is None else records
        per = r.groupBy(*DELIVERY).agg(
            F.count(F.lit(1)).alias("rows_parsed"),
            F.sum(F.when(F.col("_good"), 1).otherwise(0)).alias("rows_loaded"))
        everyone = (chosen if chosen is not None else self.lines).select(*DELIVERY).distinct()
        joined = everyone.join(per, DELIVERY, "left")
        parsed = F.coalesce(F.col("rows_parsed"), F.lit(0)).cast("bigint")
        loaded = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint")
        return joined.select(*DELIVERY, parsed.alias("rows_parsed"), loaded.alias("rows_loaded"),
                             (parsed - loaded).alias("rows_rejected"))


def _sales_with_source(records: DataFrame, with_time: bool) -> DataFrame:
    cols = [F.col("sale_id").cast("bigint"), F.col("customer_id").cast("bigint"),
            F.col("product_id").cast("bigint"), F.col("branch_id").cast("bigint"),
            F.col("quantity").cast("bigint"), F.col("sale_date").cast("date"),
            F.col("total_amount").cast("decimal(12,2)"),
            F.col("file_name").alias("source_file")]
    if with_time:
        cols.append(F.col("modified_at").alias("source_modified_at"))
    cols.append(F.col("line_no").cast("bigint").alias("source_line"))
    return records.select(*cols)


def _load(spark: SparkSession, data_dir: str, spec: CsvSpec, label: str) -> StageLoad:
    lines = Warehouse(spark, data_dir).landed.select(*LINE_COLUMNS)
    return StageLoad(spark, lines, spec, new_work_dir(spark, label))


# -------------------------------------------------------------------- jobs

def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery in the landing stage with its byte size and line count."""
    d = deliveries(Warehouse(spark, data_dir).landed.select(*LINE_COLUMNS))
    return d.select("file_name", "modified_at", "size_bytes", "line_count")


STAGE_LISTING_SQL = """
SELECT file_name, modified_at, sum(octet_length(encode(line)) + 1)::BIGINT AS size_bytes,
       count(*) AS line_count
FROM landed_lines GROUP BY 1, 2
"""


def load_sales_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-or-nothing copy: deliveries with any bad record load nothing.

    Rejected deliveries are reported with their first bad line and bad
    record count in the ``rejected_files`` table of the work folder.
    """
    load = _load(spark, data_dir, SALES_CSV, "load-strict")
    per = load.parsed.groupBy(*DELIVERY).agg(
        F.min(F.when(~F.col("_good"), F.col("line_no"))).alias("first_bad_line"),
        F.sum(F.when(~F.col("_good"), 1).otherwise(0)).alias("bad_records"))
    per.filter(F.col("bad_records") > 0).write.mode("overwrite") \
       .parquet(f"{load.work}/rejected_files")
    accepted = per.filter(F.col("bad_records") == 0)
    rows = _sales_with_source(load.only(accepted), with_time=False)
    return load.append(rows, "sales")


def load_sales_files_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load good records, quarantine bad ones; report per-delivery counts."""
    load = _load(spark, data_dir, SALES_CSV, "load-continue")
    load.append(sale_columns(load.good()), "sales")
    load.quarantine()
    counts = load.counts()
    counts.write.mode("overwrite").parquet(f"{load.work}/load_counts")
    return spark.read.parquet(f"{load.work}/load_counts")


def rejected_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine: every landed sales line failing parsing or typing, verbatim."""
    load = _load(spark, data_dir, SALES_CSV, "quarantine")
    return load.quarantine()


def new_deliveries(spark: SparkSession, lines: DataFrame, ledger_path: str,
                   stash: str) -> DataFrame:
    """Deliveries to load: first landings whose name and content the ledger lacks.

    The ledger holds (file_name, modified_at, size_bytes, line_count,
    fingerprint) of every delivery loaded so far.  The choice is written to
    ``stash`` so every later step sees the same deliveries.
    """
    d = deliveries(lines)
    fresh = d.join(first_landings(lines, d), DELIVERY, "left_semi")
    content = ["file_name", "size_bytes", "line_count", "_h1", "_h2"]
    ledger = read_if_written(spark, ledger_path)
    if ledger is not None:
        fresh = fresh.join(ledger.select(*content), content, "left_anti")
    fresh.write.parquet(stash)
    return spark.read.parquet(stash)


def new_files_load(spark: SparkSession, lines: DataFrame, spec: CsvSpec,
                   work: str) -> StageLoad:
    """A default-copy load: only deliveries new to the ledger are parsed.

    Call ``record`` once everything that the load gives is written.
    """
    scoped = lines.filter(F.col("file_name").startswith(spec.prefix))
    load_id = new_load_id()
    chosen = new_deliveries(spark, scoped, f"{work}/ledger", f"{work}/{load_id}/to_load")
    return StageLoad(spark, scoped, spec, work, chosen=chosen, load_id=load_id)


def load_sales_skip_loaded(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Default copy: skip re-landed files whose name and content were already loaded.

    Loads given the same ``work_dir`` share a ledger and a table; the table is returned.
    """
    work = work_dir or new_work_dir(spark, "load-skip")
    load = new_files_load(spark, Warehouse(spark, data_dir).landed.select(*LINE_COLUMNS),
                      SALES_CSV, work)
    load.quarantine()
    load.append(_sales_with_source(load.good(), with_time=True), "sales")
    load.record()
    return load.recorded("sales")


def load_sales_force_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forced copy: every delivery loads again; repeated deliveries give repeated rows."""
    load = _load(spark, data_dir, SALES_CSV, "load-force")
    load.quarantine()
    return load.append(sale_columns(load.good()), "sales")


def load_customer_files(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Load customer deliveries (skipping identical re-landings) with length checks.

    Loads given the same ``work_dir`` share a ledger and a table; the table is returned.
    """
    work = work_dir or new_work_dir(spark, "load-customers")
    load = new_files_load(spark, Warehouse(spark, data_dir).landed.select(*LINE_COLUMNS),
                      CUSTOMERS_CSV, work)
    load.quarantine()
    rows = load.good().select(
        F.col("customer_id").cast("bigint"), "first_name", "last_name", "email", "phone",
        "address", F.col("file_name").alias("source_file"),
        F.col("modified_at").alias("source_modified_at"),
        F.col("line_no").cast("bigint").alias("source_line"))
    load.append(rows, "customers")
    load.record()
    return load.recorded("customers")


def sales_files_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily load end to end: new files into the history, then the star fact rebuilt.

    New sales deliveries load with the default copy rules, are appended to
    the sales history as a new version, the fact is rebuilt with yyyyMMdd
    date keys and written, and the key audit runs on the written model
    (stored as ``key_audit`` in the work folder).
    """
    from .quality import audit_keys
    from .reports import star_fact
    w = Warehouse(spark, data_dir)
    work = new_work_dir(spark, "daily-star")
    load = new_files_load(spark, w.landed.select(*LINE_COLUMNS), SALES_CSV, work)
    load.quarantine()
    history = VersionedTable(spark, f"{load.work}/sales_history", base=w.sales)
    version = history.append(sale_columns(load.good()), operation="COPY")
    load.record()
    fact_path = f"{load.work}/fact_sales"
    star_fact(history.read(version)).write.mode("overwrite").parquet(fact_path)
    fact = spark.read.parquet(fact_path)
    model = {"shoppers": w.shoppers, "products": w.products, "branches": w.branches,
             "calendar_days": w.calendar, "sale_records": history.read(version)}
    audit_keys(model).write.mode("overwrite").parquet(f"{load.work}/key_audit")
    return fact


def load_stage_folder(spark: SparkSession, stage_dir: str, spec: CsvSpec = SALES_CSV,
                      work_dir: str | None = None) -> DataFrame:
    """Load the CSV files found in a stage folder (continue mode).

    The folder is captured as lines (``sources.stage.read_stage_files``:
    file name below the folder, modification time, numbered lines), parsed
    once, bad lines quarantined, and the good records returned typed with
    their source file and line.
    """
    load = StageLoad(spark, read_stage_files(spark, stage_dir), spec,
                     work_dir or new_work_dir(spark, "stage-folder"))
    load.quarantine()
    return load.append(_sales_with_source(load.good(), with_time=False), "sales")


def load_csv_file(spark: SparkSession, path: str, spec: CsvSpec = SALES_CSV,
                  work_dir: str | None = None) -> DataFrame:
    """Load one CSV file of any size; return its good records with their line numbers.

    The file may be a folder of parts, which make it up in the order of their
    names, and is read by many tasks.  Its first line is skipped; each other line
    is a record, even if quotes are open at its end.  Good records are appended
    to the table ``records`` of the work folder, bad lines are kept verbatim with
    their number in ``quarantine``.
    """
    work = f"{work_dir or new_work_dir(spark, 'csv-file')}/{new_load_id()}"
    read_csv_records(spark, path, spec, joined=True).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    parsed.where(~F.col("_good")).select(*LINE_COLUMNS).write.parquet(f"{work}/quarantine")
    parsed.where("_good").select("line_no", *spec.names).write.parquet(f"{work}/records")
    return spark.read.parquet(f"{work}/records")


# ------------------------------------------------- the same results in plain SQL

# One CSV field in the reference SQL's regular expressions, which have no possessive repeats.
_SQL_FIELD = r'(?:"(?:[^"]|"")*"|[^",]*)'


def _parse_sql(spec: CsvSpec) -> str:
    """A CTE ``p`` parsing the stage lines of ``spec`` in plain SQL (DuckDB dialect)."""
    checks, values = [], []
    for i, f in enumerate(spec.fields, start=1):
        x = f"v[{i}]"
        if f.kind == "bigint":
            ok = f"(regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"
            val = f"TRY_CAST({x} AS BIGINT)"
        elif f.kind == "date":
            ok = (f"(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                  f"AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL)")
            val = f"CAST(try_strptime({x}, '%Y-%m-%d') AS DATE)"
        elif f.kind == "money":
            ok = f"regexp_full_match({x}, '-?[0-9]{{1,10}}(\\.[0-9]{{1,2}})?')"
            val = f"TRY_CAST({x} AS DECIMAL(12,2))"
        else:
            ok = f"length({x}) <= {f.max_chars}" if f.max_chars else "true"
            val = x
        checks.append(f"({x} IS NULL OR {ok})")
        values.append(f"CASE WHEN good THEN {val} END AS {f.name}")
    n = len(spec.fields)
    return f"""
WITH r AS (
  SELECT file_name, modified_at, line_no, line, regexp_replace(line, '\r$', '') AS t
  FROM landed_lines WHERE starts_with(file_name, '{spec.prefix}') AND line_no > 1),
f AS (
  SELECT *, regexp_full_match(t, '{_SQL_FIELD}(?:,{_SQL_FIELD})*') AS formed,
         list_transform(regexp_extract_all(',' || t, ',({_SQL_FIELD})', 1),
           lambda x: CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS u
  FROM r),
g AS (
  SELECT *, list_transform(u, lambda x: CASE WHEN x IN ('', 'null', 'NULL') THEN NULL ELSE x END) AS v
  FROM f),
h AS (
  SELECT *, coalesce(formed AND len(v) = {n} AND {' AND '.join(checks)}, false) AS good FROM g),
p AS (SELECT file_name, modified_at, line_no, line, good, {', '.join(values)} FROM h),
dl AS (
  SELECT file_name, modified_at,
         string_agg(line || chr(10), '' ORDER BY line_no) AS content
  FROM landed_lines WHERE starts_with(file_name, '{spec.prefix}') GROUP BY 1, 2),
firsts AS (
  SELECT file_name, modified_at FROM dl a
  WHERE NOT EXISTS (SELECT 1 FROM dl b WHERE b.file_name = a.file_name
                    AND b.content = a.content AND b.modified_at < a.modified_at))
"""


_SALES_PARSE = _parse_sql(SALES_CSV)
_SALE_COLS = "sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount"

REJECTED_SALES_LINES_SQL = _SALES_PARSE + """
SELECT file_name, modified_at, line_no, line FROM p WHERE NOT good
"""

LOAD_SALES_FILES_CONTINUE_SQL = _SALES_PARSE + """
SELECT d.file_name, d.modified_at, coalesce(c.n, 0)::BIGINT AS rows_parsed,
       coalesce(c.ok, 0)::BIGINT AS rows_loaded, coalesce(c.n - c.ok, 0)::BIGINT AS rows_rejected
FROM dl d LEFT JOIN (SELECT file_name, modified_at, count(*) AS n,
                            sum(CASE WHEN good THEN 1 ELSE 0 END) AS ok
                     FROM p GROUP BY 1, 2) c
  ON d.file_name = c.file_name AND d.modified_at = c.modified_at
"""

LOAD_SALES_FILES_STRICT_SQL = _SALES_PARSE + f"""
SELECT {_SALE_COLS}, file_name AS source_file, line_no AS source_line FROM p
WHERE (file_name, modified_at) NOT IN (SELECT (file_name, modified_at) FROM p WHERE NOT good)
"""

LOAD_SALES_FORCE_RELOAD_SQL = _SALES_PARSE + f"""
SELECT {_SALE_COLS} FROM p WHERE good
"""

LOAD_SALES_SKIP_LOADED_SQL = _SALES_PARSE + f"""
SELECT {_SALE_COLS}, p.file_name AS source_file, p.modified_at AS source_modified_at,
       line_no AS source_line
FROM p JOIN firsts ON p.file_name = firsts.file_name AND p.modified_at = firsts.modified_at
WHERE good
"""

LOAD_CUSTOMER_FILES_SQL = _parse_sql(CUSTOMERS_CSV) + """
SELECT customer_id, first_name, last_name, email, phone, address, p.file_name AS source_file,
       p.modified_at AS source_modified_at, line_no AS source_line
FROM p JOIN firsts ON p.file_name = firsts.file_name AND p.modified_at = firsts.modified_at
WHERE good
"""

SALES_FILES_TO_STAR_SQL = _SALES_PARSE + f"""
SELECT sale_id, customer_id, product_id, branch_id,
       CAST(strftime(sale_date, '%Y%m%d') AS BIGINT) AS date_id, quantity, total_amount
FROM (SELECT {_SALE_COLS} FROM sale_records
      UNION ALL
      SELECT {_SALE_COLS} FROM p
      JOIN firsts ON p.file_name = firsts.file_name AND p.modified_at = firsts.modified_at
      WHERE good)
"""

# The stage folder holds the latest landing of each file name.
STAGE_FOLDER_LOAD_SQL = _SALES_PARSE + f"""
SELECT {_SALE_COLS}, p.file_name AS source_file, line_no AS source_line
FROM p JOIN (SELECT file_name, max(modified_at) AS modified_at FROM landed_lines
             GROUP BY 1) l
  ON p.file_name = l.file_name AND p.modified_at = l.modified_at
WHERE good
"""


def joined_sales_file_sql() -> str:
    """Good records of all sales deliveries joined into one file, in plain SQL."""
    return f"""
WITH j AS (SELECT 'sales/all.csv' AS file_name, NULL::TIMESTAMP AS modified_at, line,
                  row_number() OVER (ORDER BY modified_at, file_name, line_no) AS line_no
           FROM landed_lines WHERE file_name LIKE 'sales/%'),
{_parse_sql(SALES_CSV).replace("landed_lines", "j").replace("WITH ", "", 1)}
SELECT line_no, sale_id, customer_id, product_id, branch_id, quantity, sale_date, total_amount
FROM p WHERE good
"""
