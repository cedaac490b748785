"""CSV stage parsing and load jobs: hand-built odd lines and SQL over real deliveries."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tillroll.plans import loading, upserts
from tillroll.sources.stage import (CUSTOMERS_CSV, SALES_CSV, deliveries, first_landings,
                                    list_stage_folder, parse_records, read_csv_records,
                                    read_stage_files)
from oracle import compare, duck

T1 = dt.datetime(2026, 3, 1, 10, 0)
T2 = dt.datetime(2026, 3, 2, 10, 0)
HEADER = "sale_id,customer_id,product_id,branch_id,quantity,sale_date,total_amount"

# Made-up delivery lines for the test: each record line exercises one rule.
SALES_LINES = [
    ("1,2,3,4,5,2025-01-31,10.50", True),
    ("1,2,3,4,5,2025-01-31,10.50\r", True),        # CRLF line end
    ('"7",2,3,4,5,2025-01-31,"1"', True),          # quoted numbers
    ("8,,null,NULL,5,2025-01-31,", True),           # null tokens
    ("9,2,3,4,5,2025-02-30,10", False),             # impossible date
    ("9,2,3,4,5,07/03/2025,10", False),             # wrong date format
    ("9,2,3,4,two,2025-01-31,10", False),           # word for a number
    ("9,2,3,4, 3,2025-01-31,10", False),            # leading space
    ("9,2,3,4,1.5,2025-01-31,10", False),           # fractional quantity
    ("1234567890123456789012,2,3,4,5,2025-01-31,1", False),  # 22 digits
    ("9,2,3,4,5,2025-01-31,12345678901", False),    # 11 integer digits
    ("9,2,3,4,5,2025-01-31,1.005", False),          # 3 decimals
    ("9,2,3,4,5,2025-01-31,$40.00", False),         # currency sign
    ('9,2,3,4,5,2025-01-31,"12,345.00"', False),    # thousands separator
    ("9,2,3,4,5,2025-01-31", False),                # too few fields
    ("9,2,3,4,5,2025-01-31,1,extra", False),        # too many fields
    ('9,2,3,4,5,2025-01-31,"1', False),             # unclosed quote
    ("", False),                                    # empty line
    ("-9,-2,3,4,-5,2025-01-31,-0.5", True),         # negatives
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp_ntz, "
                                       "line_no bigint, line string")


def test_sales_record_rules(spark):
    rows = [("sales/a.csv", T1, 1, HEADER)] + [
        ("sales/a.csv", T1, i + 2, line) for i, (line, _) in enumerate(SALES_LINES)]
    got = {r.line_no: r._good for r in parse_records(_lines(spark, rows), SALES_CSV).collect()}
    want = {i + 2: ok for i, (_, ok) in enumerate(SALES_LINES)}
    assert got == want


def test_very_long_lines_are_quarantined_and_good_lines_load(spark):
    # Made-up lines: one enormous quoted field, one line of separators.
    rows = [("sales/a.csv", T1, 2, '9,2,3,4,5,2025-01-31,"' + "x" * 500_000 + '"'),
            ("sales/a.csv", T1, 3, "," * 200_000),
            ("sales/a.csv", T1, 4, "1,2,3,4,5,2025-01-31,10.50")]
    got = {r.line_no: r._good for r in
           parse_records(_lines(spark, rows), SALES_CSV).select("line_no", "_good").collect()}
    assert got == {2: False, 3: False, 4: True}


def test_sales_typed_values(spark):
    rows = [("sales/a.csv", T1, 2, '"7",2,3,4,5,2025-01-31,"1"'),
            ("sales/a.csv", T1, 3, "8,,null,NULL,5,2025-01-31,")]
    out = {r.line_no: r for r in parse_records(_lines(spark, rows), SALES_CSV).collect()}
    assert out[2].sale_id == 7 and out[2].total_amount == Decimal("1.00")
    assert out[3].customer_id is None and out[3].product_id is None
    assert out[3].branch_id is None and out[3].total_amount is None
    assert out[3].sale_date == dt.date(2025, 1, 31)


def test_customer_text_rules(spark):
    head = "customer_id,first_name,last_name,email,phone,address"
    # Made-up customer rows: quoted comma, doubled quote, accents, an address too long.
    rows = [("customers/c.csv", T1, 1, head),
            ("customers/c.csv", T1, 2, '5,Ann,"O""Neil",a@x.test,123,"1 Road, Town"'),
            ("customers/c.csv", T1, 3, "6,Zoë,Brontë,z@x.test,123,addr"),
            ("customers/c.csv", T1, 4, "7,Al,Bo,a@x.test,123," + "x" * 101),
            ("customers/c.csv", T1, 5, "8,Al,Bo,a@x.test,123456789012345678901,addr")]
    out = {r.line_no: r for r in parse_records(_lines(spark, rows), CUSTOMERS_CSV).collect()}
    assert out[2]._good and out[2].last_name == 'O"Neil' and out[2].address == "1 Road, Town"
    assert out[3]._good and out[3].first_name == "Zoë"
    assert not out[4]._good and not out[5]._good


def test_identical_relanding_is_skipped(spark):
    rows = [("sales/a.csv", T1, 1, HEADER), ("sales/a.csv", T1, 2, "1,2,3,4,5,2025-01-31,1"),
            ("sales/a.csv", T2, 1, HEADER), ("sales/a.csv", T2, 2, "1,2,3,4,5,2025-01-31,1"),
            ("sales/b.csv", T1, 1, HEADER), ("sales/b.csv", T1, 2, "1,2,3,4,5,2025-01-31,1"),
            ("sales/b.csv", T2, 1, HEADER), ("sales/b.csv", T2, 2, "1,2,3,4,5,2025-01-31,2")]
    firsts = sorted((r.file_name, r.modified_at) for r in
                    first_landings(_lines(spark, rows)).collect())
    assert firsts == [("sales/a.csv", T1), ("sales/b.csv", T1), ("sales/b.csv", T2)]
    sizes = {(r.file_name, r.modified_at): r.size_bytes
             for r in deliveries(_lines(spark, rows)).collect()}
    assert sizes[("sales/a.csv", T1)] == len(HEADER) + 1 + len("1,2,3,4,5,2025-01-31,1") + 1


def test_read_stage_files_round_trip(spark, tmp_path):
    folder = tmp_path / "stage" / "sales"
    folder.mkdir(parents=True)
    (folder / "x.csv").write_bytes(b"h1,h2\r\n1,2\r\n3,4\r\n")
    [listed] = list_stage_folder(spark, str(tmp_path / "stage")).collect()
    assert listed.file_name == "sales/x.csv" and listed.size_bytes == 17
    lines = read_stage_files(spark, str(tmp_path / "stage")).collect()
    assert sorted((r.file_name, r.line_no, r.line) for r in lines) == [
        ("sales/x.csv", 1, "h1,h2\r"), ("sales/x.csv", 2, "1,2\r"), ("sales/x.csv", 3, "3,4\r")]


CASES = [
    (loading.stage_listing, loading.STAGE_LISTING_SQL),
    (loading.rejected_sales_lines, loading.REJECTED_SALES_LINES_SQL),
    (loading.load_sales_files_continue, loading.LOAD_SALES_FILES_CONTINUE_SQL),
    (loading.load_sales_files_strict, loading.LOAD_SALES_FILES_STRICT_SQL),
    (loading.load_sales_force_reload, loading.LOAD_SALES_FORCE_RELOAD_SQL),
    (loading.load_sales_skip_loaded, loading.LOAD_SALES_SKIP_LOADED_SQL),
    (loading.load_customer_files, loading.LOAD_CUSTOMER_FILES_SQL),
    (loading.sales_files_to_star, loading.SALES_FILES_TO_STAR_SQL),
    (upserts.merge_staged_sales, upserts.MERGE_STAGED_SALES_SQL),
    (upserts.append_staged_rows, upserts.APPEND_STAGED_ROWS_SQL),
    (upserts.delete_nonpositive_quantity, upserts.DELETE_NONPOSITIVE_QUANTITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_matches_sql(spark, data_root, which, fn, sql):
    data_dir = os.path.join(data_root, which)
    compare(fn(spark, data_dir), duck(data_dir), sql)


def test_force_reload_is_skip_loaded_plus_skipped(spark, data_root):
    from pyspark.sql import functions as F
    d = os.path.join(data_root, "sf0.1")
    force = loading.load_sales_force_reload(spark, d)
    skip = loading.load_sales_skip_loaded(spark, d).drop("source_file", "source_modified_at",
                                                         "source_line")
    assert force.count() >= skip.count()
    assert skip.exceptAll(force).count() == 0


def test_merge_twice_changes_nothing_but_keyless_rows(spark, sf_mid):
    from pyspark.sql import functions as F
    from tillroll.sources.tables import Warehouse
    w = Warehouse(spark, sf_mid)
    once = upserts.merge_staged(w.sales, w.staged)
    twice = upserts.merge_staged(once, w.staged)
    keyless = w.staged.filter(F.col("sale_id").isNull()).dropDuplicates(
        ["file_name", "line_no"]).count()
    assert twice.count() == once.count() + keyless
    assert once.filter(F.col("sale_id").isNotNull()).exceptAll(
        twice.filter(F.col("sale_id").isNotNull())).count() == 0


def test_csv_reader_agrees_with_line_parser(spark, tmp_path):
    folder = tmp_path / "csv" / "sales"
    folder.mkdir(parents=True)
    lines = [line for line, _ in SALES_LINES
             if line and not line.endswith('"1')]
    (folder / "a.csv").write_text(HEADER + "\n" + "\n".join(lines) + "\n")
    (folder / "b.csv").write_bytes((HEADER + "\r\n1,2,3,4,5,2025-01-31,2\r\n").encode())
    got = sorted(((r.sale_id, r.total_amount, r._good)
                  for r in read_csv_records(spark, str(tmp_path / "csv"), SALES_CSV).collect()),
                 key=repr)
    rows = [("sales/a.csv", T1, i + 2, line) for i, line in enumerate(lines)]
    rows += [("sales/b.csv", T1, 2, "1,2,3,4,5,2025-01-31,2\r")]
    want = sorted(((r.sale_id, r.total_amount, r._good)
                   for r in parse_records(_lines(spark, rows), SALES_CSV).collect()), key=repr)
    assert got == want


def test_csv_reader_rejects_records_of_another_length(spark, tmp_path):
    folder = tmp_path / "short"
    folder.mkdir()
    long_line = "1" + "," * 200_000
    bad = ["9,2,3,4,5,2025-01-31", "9,2,3,4,5,2025-01-31,1.00,7", "9", long_line,
           "x" * 500_000 + ",2,3,4,5,2025-01-31,1.00"]
    good = "8,2,3,4,5,2025-01-31,"
    (folder / "c.csv").write_text("\n".join([HEADER, *bad, good]) + "\n")
    rows = read_csv_records(spark, str(folder), SALES_CSV).collect()
    assert [r.sale_id for r in rows if r._good] == [8]
    assert [r.line for r in rows if not r._good] == bad


def test_lines_of_a_file_in_many_blocks_are_numbered(spark, tmp_path):
    """Made-up file: no real header, lines of all lengths, its first line again, bytes that are no text."""
    folder = tmp_path / "big"
    folder.mkdir()
    good = [f"{k},2,3,4,5,2025-01-31,{'0' * (k % 5)}1" for k in range(2, 4000)]
    lines = [b"not a header", *[line.encode() for line in good]]
    lines[100:102] = [b"not a header", b"7,2,3,4,5,2025-01-31,\xff"]
    lines[2000] = b"x" * 20_000
    (folder / "a.csv").write_bytes(b"\n".join(lines) + b"\n")
    (folder / "b.csv").write_bytes(b"h\n1,2,3,4,5,2025-01-31,2")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = read_csv_records(spark, str(folder), SALES_CSV)
        assert found.select("file_name").distinct().count() == 2
        rows = [r for r in found.collect() if r.file_name.endswith("a.csv")]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r.line_no for r in rows) == list(range(2, len(lines) + 1))
    assert all(r.line.encode() == lines[r.line_no - 1] for r in rows if r.line_no != 102)
    assert sorted(r.line_no for r in rows if not r._good) == [101, 102, 2001]


def test_conform_types_text_columns(spark):
    from tillroll.sources.stage import conform
    # Made-up text rows: one good, one with an impossible date, one too-long name.
    df = spark.createDataFrame(
        [("1", "Ann", "Lee", "a@x.test", "123", "addr", "x"),
         ("2", "Bo", "Ng", None, None, None, "y"),
         ("x3", "Al", "Bo", "b@x.test", "1", "a", "z"),
         ("4", "A" * 51, "Bo", "b@x.test", "1", "a", "w")],
        "customer_id string, first_name string, last_name string, email string, "
        "phone string, address string, tag string")
    out = {r.tag: r for r in conform(df, CUSTOMERS_CSV).collect()}
    assert out["x"]._good and out["x"].customer_id == 1
    assert out["y"]._good and out["y"].email is None
    assert not out["z"]._good and out["z"].customer_id is None
    assert not out["w"]._good


def test_loads_repeat_safely(spark, sf_small, scratch, monkeypatch):
    """A load that fails before its ledger entry leaves nothing behind; a second one adds nothing."""
    load = lambda: loading.load_sales_skip_loaded(spark, sf_small, scratch)

    def fail(_):
        raise RuntimeError("stopped before the ledger was written")

    with monkeypatch.context() as patch:
        patch.setattr(loading.StageLoad, "record", fail)
        with pytest.raises(RuntimeError):
            load()
    for _ in range(2):
        compare(load(), duck(sf_small), loading.LOAD_SALES_SKIP_LOADED_SQL)


def test_a_table_not_yet_written_reads_as_none(spark, scratch):
    from tillroll.sources.tables import read_if_written
    path = f"{scratch}/numbers"
    assert read_if_written(spark, path) is None
    spark.range(3).write.parquet(path)
    assert read_if_written(spark, path).count() == 3


def test_parts_of_a_file_are_numbered_on(spark, scratch):
    # Made up: one file in three parts; only the first has the header.
    os.makedirs(f"{scratch}/sales")
    for part, ids in enumerate([[1, 2], [], [3, 4, 5]]):
        lines = ([HEADER] if part == 0 else []) + [f"{k},1,1,1,1,2024-01-0{k},9.50" for k in ids]
        with open(f"{scratch}/sales/part-{part}.csv", "w") as out:
            out.writelines(line + "\n" for line in lines)
    loaded = loading.load_csv_file(spark, f"{scratch}/sales", work_dir=f"{scratch}/load")
    assert sorted((r.line_no, r.sale_id) for r in loaded.collect()) == [(k + 1, k) for k in range(1, 6)]
