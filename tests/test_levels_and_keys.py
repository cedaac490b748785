"""Drill-down levels, restated months, row history and enforced keys against SQL and laws."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import compare, duck
from tillroll.operators.changelog import main_upto, state
from tillroll.plans import drilldown, row_history, star_keys
from tillroll.sources.tables import SALE_COLUMNS, Warehouse

CASES = [(drilldown.sales_drilldown, drilldown.SALES_DRILLDOWN_SQL),
         (drilldown.restated_branch_months, drilldown.RESTATED_BRANCH_MONTHS_SQL),
         (row_history.sale_row_history, row_history.SALE_ROW_HISTORY_SQL),
         (star_keys.enforce_star_keys, star_keys.ENFORCE_STAR_KEYS_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_result_equals_sql(spark, sf_mid, fn, sql):
    compare(fn(spark, sf_mid).select(*[c[0] for c in duck(sf_mid).execute(sql).description]),
            duck(sf_mid), sql)


def test_row_history_gives_every_past_table(spark, sf_small):
    log = Warehouse(spark, sf_small).sale_log
    history = row_history.sale_row_history(spark, sf_small)
    for version in (1, 200, 360):
        past = history.where((F.col("valid_from") <= version)
                             & (F.col("valid_to").isNull() | (F.col("valid_to") > version)))
        rows = past.withColumn("k", F.explode(F.sequence(F.lit(1), "copies"))).select(*SALE_COLUMNS)
        table = state(log, main_upto(version))
        assert table.count() > 0
        assert rows.exceptAll(table).isEmpty() and table.exceptAll(rows).isEmpty()


def test_written_star_has_no_key_violation(spark, sf_small, scratch, monkeypatch):
    monkeypatch.setattr(star_keys, "new_work_dir", lambda *_: scratch)
    fact = star_keys.enforce_star_keys(spark, sf_small)
    read = lambda name: spark.read.parquet(os.path.join(scratch, name))
    assert read("key_audit").agg(F.sum("violations")).first()[0] == 0
    sales = Warehouse(spark, sf_small).sales.distinct().count()
    assert fact.count() + read("quarantine").count() == sales
