"""The daily load task against a plain replay of its runs, one by one, on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tillroll.plans import scheduled_loads
from tillroll.plans.upserts import merge_staged
from tillroll.sources.tables import SALE_SCHEMA

DAY = dt.date(2026, 1, 5)


def _at(day, hour, minute=0):
    return dt.datetime(2026, 7, day, hour, minute)


def _sale(sale_id, amount, quantity=1):
    return (sale_id, 1, 2, 3, quantity, DAY, None if amount is None else Decimal(amount))


HISTORY = [_sale(1, "10.00"), _sale(1, "10.00"), _sale(2, None), _sale(3, "5.50")]
# Two runs touch sale 1, one row is delivered twice, one arrives exactly at a due time,
# two have no key, and nothing arrives for the runs of the 4th and the 5th.
STAGED = [
    ("a", 2, _at(1, 0, 59), *_sale(1, "20.00")), ("a", 3, _at(1, 0, 59), *_sale(9, "1.00")),
    ("a", 3, _at(1, 0, 59), *_sale(9, "1.00")), ("b", 2, _at(1, 1), *_sale(1, None)),
    ("b", 3, _at(1, 1), *_sale(9, "4.00")), ("b", 4, _at(1, 1), *_sale(None, "7.00")),
    ("c", 2, _at(2, 9), *_sale(2, "3.00")), ("c", 3, _at(2, 9), *_sale(2, "2.00")),
    ("d", 2, _at(5, 8), *_sale(None, None)), ("d", 3, _at(5, 8), *_sale(1, "1.25")),
]


def _replay():
    """Each run in turn over a plain list of (sale_id, amount)."""
    table = [(row[0], row[6]) for row in HISTORY]
    due, out = _at(1, 1), []
    while due <= _at(6, 1):
        rows = {r[:2]: r for r in STAGED if due - dt.timedelta(days=1) <= r[2] < due}.values()
        winners = {r[3]: r[9] for r in sorted(rows, key=lambda r: (r[2], r[0], r[1])) if r[3]}
        updated = sum(k in winners for k, _ in table)
        new = [(k, v) for k, v in winners.items() if k not in {k for k, _ in table}]
        new += [(None, r[9]) for r in rows if r[3] is None]
        table = [(k, winners.get(k, v)) for k, v in table] + new
        amounts = [v for _, v in table if v is not None]
        out.append((due, len(rows), len(new), updated, len(table),
                    sum(amounts) if amounts else None))
        due += dt.timedelta(days=1)
    return out


@pytest.fixture()
def tables(spark):
    return (spark.createDataFrame(HISTORY, SALE_SCHEMA),
            spark.createDataFrame(STAGED, "file_name string, line_no bigint, "
                                          f"arrived_at timestamp_ntz, {SALE_SCHEMA}"))


def _rows(df):
    return [tuple(r) for r in df.orderBy("scheduled_time").collect()]


def test_reports_equal_a_replay_and_the_table_one_merge(spark, tables, scratch):
    history, staged = tables
    got = scheduled_loads.run_due_loads(spark, history, staged, scratch)
    assert _rows(got) == _replay()
    table = scheduled_loads.VersionedTable(spark, f"{scratch}/sales", base=history).read()
    want = merge_staged(history, staged)
    assert table.exceptAll(want).count() == 0 and want.exceptAll(table).count() == 0


def test_later_starts_carry_on_and_failures_are_repeated(spark, tables, scratch, monkeypatch):
    history, staged = tables

    def start(until=None):
        return _rows(scheduled_loads.run_due_loads(spark, history, staged, scratch, until))

    assert start(until=_at(2, 23)) == _replay()[:2]

    def fail(*_, **__):
        raise RuntimeError("stopped before the merge was published")

    with monkeypatch.context() as patch:
        patch.setattr(scheduled_loads, "staged_replacements", fail)
        with pytest.raises(RuntimeError):
            start()
    [failure] = spark.read.parquet(f"{scratch}/failures").collect()
    assert failure.state == "FAILED" and failure.scheduled_time == _at(3, 1)
    assert start() == _replay()
    assert start() == _replay()  # nothing is due any more
    assert scheduled_loads.VersionedTable(spark, f"{scratch}/sales", base=history).versions() \
        == [0, 1, 2]


def test_without_staged_rows_no_run_is_due(spark, tables, scratch):
    history, staged = tables
    got = scheduled_loads.run_due_loads(spark, history, staged.limit(0), scratch)
    assert got.columns == scheduled_loads.REPORT and got.count() == 0
