"""The landing stage: delivered CSV files captured as lines, parsed in Spark.

A *delivery* is one landing of a file: ``(file_name, modified_at)``.  The
stage is held as one row per line, ``(file_name, modified_at, line_no,
line)`` with line 1 the header, which keeps the position of every record so
that rejected lines can be quarantined verbatim with their file and line.
``read_stage_files`` captures such rows from files in a folder; landing
systems that already keep line tables feed them in directly.

Parsing is done with built-in SQL expressions on each line, so it runs in
whole-stage code generation on every executor with no Python per row:

* one trailing carriage return is dropped (CRLF files);
* a line must be well-formed CSV: fields separated by ``,``, a field either
  unquoted without ``"`` or ``,``, or wrapped in ``"`` with ``""`` for a
  quote inside;
* fields are unquoted, and ``''``, ``null`` and ``NULL`` become NULL;
* typed fields must match their declared type exactly (no trimming):
  64-bit base-10 integers, real ``yyyy-MM-dd`` dates, money with at most ten
  integer digits (amounts: eight) and two decimals, and text within its
  declared length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_dir

LINE_COLUMNS = ["file_name", "modified_at", "line_no", "line"]

# Possessive repeats (*+) never go back, so lines of any length take constant stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'[^",]*+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
# A whole line of well-formed CSV fields.
WELL_FORMED = f"^{_FIELD}(?:,{_FIELD})*+\\z"
# One field preceded by its separator (the line is prefixed with a comma).
FIELD_AFTER_COMMA = f",({_QUOTED}|{_PLAIN})"

# Text tokens that mean NULL in a delivered file.
NULL_TOKENS = ["", "null", "NULL"]

INTEGER = r"^-?[0-9]+\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONEY = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?\z"
AMOUNT = r"^-?[0-9]{1,8}(\.[0-9]{1,2})?\z"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Kinds of declared fields with the type that they load as.
SQL_TYPES = {"bigint": "bigint", "date": "date", "timestamp": "timestamp_ntz",
             "money": "decimal(12,2)", "amount": "decimal(10,2)", "text": "string"}


@dataclass(frozen=True)
class Field:
    """A declared CSV column: name, kind (a key of ``SQL_TYPES``), text length."""
    name: str
    kind: str
    max_chars: int | None = None


@dataclass(frozen=True)
class CsvSpec:
    """A declared file layout: folder prefix in the stage and its columns in order."""
    prefix: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


# Sales files: sale_id,customer_id,product_id,branch_id,quantity,sale_date,total_amount
SALES_CSV = CsvSpec("sales/", (
    Field("sale_id", "bigint"), Field("customer_id", "bigint"), Field("product_id", "bigint"),
    Field("branch_id", "bigint"), Field("quantity", "bigint"), Field("sale_date", "date"),
    Field("total_amount", "money")))

# Customer files: customer_id,first_name,last_name,email,phone,address
CUSTOMERS_CSV = CsvSpec("customers/", (
    Field("customer_id", "bigint"), Field("first_name", "text", 50),
    Field("last_name", "text", 50), Field("email", "text", 100), Field("phone", "text", 20),
    Field("address", "text", 100)))


def numbered_lines(spark: SparkSession, path: str, joined: bool = False) -> DataFrame:
    """Lines of the text files at ``path``: file_path, modified_at, line_no (from 1) and line.

    A large file is read by many tasks, one for each block.  The lines are
    written once with ids that rise within a block; a line's number follows from
    its id, the first id of its block, and the lines of the file's earlier
    blocks.  Only those counts, a row per block, are put in order.  A line ends
    at its newline alone, and bytes that are no UTF-8 stay as they are.  With
    ``joined`` the files are parts of one file, in the order of their names, and
    the numbers run on from part to part.
    """
    read = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_block_start").alias("_block"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
                    F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    folder = new_work_dir(spark, "lines")
    read.write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")
    one_file = F.lit(0) if joined else F.col("file_path")
    earlier = (Window.partitionBy(one_file).orderBy("file_path", "_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    (lines.groupBy("file_path", "_block").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
     .select("file_path", "_block",
             (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
     .write.parquet(f"{folder}/blocks"))
    return (lines.join(spark.read.parquet(f"{folder}/blocks"), ["file_path", "_block"])
            .select("file_path", "modified_at", (F.col("_id") + F.col("_shift")).alias("line_no"), "line"))


def read_stage_files(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Capture the files below ``stage_dir`` as stage lines.

    ``file_name`` is the path below ``stage_dir`` and ``modified_at`` the file's
    modification time.  See ``numbered_lines``.
    """
    root = stage_dir.rstrip("/")
    return numbered_lines(spark, root).select(
        F.regexp_replace(F.url_decode(F.regexp_replace("file_path", r"\+", "%2B")),
                         r"^.*?" + _escape(root.split(":", 1)[-1]) + "/", "").alias("file_name"),
        "modified_at", "line_no", "line")


def list_stage_folder(spark: SparkSession, stage_dir: str) -> DataFrame:
    """One row per file below ``stage_dir``: name below the folder, modification time, size.

    Only the listing columns of the binary-file source are selected, so file
    contents are never read.
    """
    root = stage_dir.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
                  .select("path", "modificationTime", "length"))
    return files.select(
        F.regexp_replace(F.col("path"), r"^.*?" + _escape(root.split(":", 1)[-1]) + "/", "")
         .alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").cast("bigint").alias("size_bytes"))


def _escape(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery with its size in bytes, line count and a content fingerprint.

    The fingerprint combines two independent 64-bit hashes of every
    (line_no, line) pair, summed exactly as decimals, with the line count
    and byte size; equal content always gives equal fingerprints, and
    different content colliding on all of them is vanishingly unlikely.
    It is computed by partial aggregation, so no file's lines are ever
    gathered into one row.
    """
    size = F.octet_length(F.col("line")).cast("bigint") + 1
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), F.col("line"), F.col("line_no")).cast("decimal(38,0)")
    return lines.groupBy("file_name", "modified_at").agg(
        F.sum(size).cast("bigint").alias("size_bytes"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))


def first_landings(lines: DataFrame, delivered: DataFrame | None = None) -> DataFrame:
    """Deliveries that are not byte-identical re-landings of an earlier one.

    Returns ``(file_name, modified_at)`` of every delivery whose file_name
    and content did not arrive before (by ``modified_at``).  One row per
    delivery, so the window over each name's landings is small.  Pass the
    ``deliveries`` of ``lines`` when already computed.
    """
    d = deliveries(lines) if delivered is None else delivered
    same = Window.partitionBy("file_name", "size_bytes", "line_count", "_h1", "_h2") \
                 .orderBy("modified_at")
    return (d.withColumn("_rn", F.row_number().over(same)).filter(F.col("_rn") == 1)
             .select("file_name", "modified_at"))


def parse_records(lines: DataFrame, spec: CsvSpec) -> DataFrame:
    """Parse record lines (``line_no > 1``) of deliveries under ``spec.prefix``.

    Output: the line columns, the typed declared columns, and ``_good``
    (true for a record that has exactly the declared fields and every
    non-null field of its declared type).
    """
    recs = lines.filter(F.col("file_name").startswith(spec.prefix) & (F.col("line_no") > 1))
    return _parse_lines(recs.select(*LINE_COLUMNS), spec)


def _parse_lines(recs: DataFrame, spec: CsvSpec) -> DataFrame:
    """``recs`` with the declared columns read from ``line``, and ``_good``."""
    columns = recs.columns
    text = F.when(F.col("line").endswith("\r"),
                  F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    recs = recs.withColumn("_text", text)
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(FIELD_AFTER_COMMA), 1)
    unquoted = F.transform(raw, lambda f: F.when(
        f.startswith('"'),
        F.regexp_replace(F.regexp_replace(f, r'^"|"\z', ""), '""', '"')).otherwise(f))
    nulled = F.transform(unquoted, lambda f: F.when(f.isin(*NULL_TOKENS), F.lit(None)).otherwise(f))
    formed = F.is_valid_utf8("_text") & F.col("_text").rlike(WELL_FORMED)
    recs = recs.withColumn("_formed", formed) \
               .withColumn("_fields", F.when(F.col("_formed"), nulled))
    n = len(spec.fields)
    shape_ok = (F.col("_formed") & (F.size("_fields") == n)).alias("_shape_ok")
    fields = recs.select(*columns, shape_ok,
                         *[F.try_element_at(F.col("_fields"), F.lit(i + 1)).alias(f.name)
                           for i, f in enumerate(spec.fields)])
    return conform(fields, spec, shape_ok="_shape_ok").drop("_shape_ok")


def conform(df: DataFrame, spec: CsvSpec, shape_ok: str | None = None) -> DataFrame:
    """Apply a declared layout to text columns named after its fields.

    Each field is converted to its declared type (64-bit integers, real
    ``yyyy-MM-dd`` dates, money with at most ten integer digits and two
    decimals, text within its length) and ``_good`` is true when every
    non-null field converted; ``shape_ok`` names a column that must also be
    true (for example a correct field count).  Other columns pass through.
    """
    ok = F.col(shape_ok) if shape_ok else F.lit(True)
    typed = []
    for fld in spec.fields:
        raw = F.col(fld.name)
        value, valid = _typed(raw, fld)
        typed.append(value.alias(fld.name))
        ok = ok & (raw.isNull() | valid)
    others = [c for c in df.columns if c not in spec.names]
    return df.select(*others, *typed, F.coalesce(ok, F.lit(False)).alias("_good"))


def _typed(raw: Column, fld: Field) -> tuple[Column, Column]:
    """(typed value, validity) of one unquoted, non-null field."""
    if fld.kind == "bigint":
        v = raw.try_cast("bigint")
        return v, raw.rlike(INTEGER) & v.isNotNull()
    if fld.kind == "date":
        v = F.try_to_date(raw, "yyyy-MM-dd")
        return v, raw.rlike(ISO_DATE) & v.isNotNull()
    if fld.kind == "money":
        v = raw.try_cast("decimal(12,2)")
        return v, raw.rlike(MONEY) & v.isNotNull()
    if fld.kind == "amount":
        v = raw.try_cast("decimal(10,2)")
        return v, raw.rlike(AMOUNT) & v.isNotNull()
    if fld.kind == "timestamp":
        v = raw.try_cast("timestamp_ntz")
        return v, raw.rlike(TIMESTAMP) & v.isNotNull()
    if fld.kind != "text":
        raise ValueError(f"unknown kind {fld.kind!r} of field {fld.name}")
    valid = F.lit(True) if fld.max_chars is None else (F.char_length(raw) <= fld.max_chars)
    return raw, valid


def read_csv_records(spark: SparkSession, path: str, spec: CsvSpec, joined: bool = False) -> DataFrame:
    """Read delivered CSV files under the declared layout, large files in many tasks.

    Files are read as text lines and parsed like those of the stage, so a
    line of any length or field count is judged and never stops the load.
    The first line of each file is left out, whatever it says.  Output:
    ``file_name`` (full path), ``modified_at``, ``line_no`` (header = 1),
    ``line``, the typed columns and ``_good``.  With ``joined`` the files are
    parts of one, and only the first part has a header (see ``numbered_lines``).
    """
    lines = numbered_lines(spark, path, joined).withColumnRenamed("file_path", "file_name")
    return _parse_lines(lines.where("line_no > 1"), spec)
