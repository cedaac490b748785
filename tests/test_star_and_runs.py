"""Star model build, the nightly report suite and the incremental session."""

import os

from pyspark.sql import functions as F

from tillroll.plans import reports, star, warehouse_files
from tillroll.sources.stage import Field
from tillroll.sources.tables import Warehouse
from oracle import compare, duck


def test_star_fact_matches_sql(spark, data_root):
    d = os.path.join(data_root, "odd")
    compare(star.build_star_fact(spark, d), duck(d), reports.STAR_FACT_SQL)


def test_star_audit_counts_date_orphans(spark, sf_mid, scratch):
    written = star.write_star(Warehouse(spark, sf_mid), scratch)
    audit = {r.check_name: r.violations for r in star.audit_star(written).collect()}
    assert set(audit) == {"pk_customer", "pk_product", "pk_branch", "pk_date", "pk_sale",
                          "fk_customer", "fk_product", "fk_branch", "fk_date"}
    fact = written["fact_sales"]
    dates = written["dim_date"].select("date_id")
    want = (fact.filter(F.col("date_id").isNull()).count()
            + fact.join(dates, "date_id", "left_anti").filter(F.col("date_id").isNotNull())
                  .count())
    assert audit["fk_date"] == want


def test_suite_writes_every_report_with_its_rows(spark, sf_small):
    out = {r.report: r.rows_written for r in star.retail_report_suite(spark, sf_small).collect()}
    assert set(out) == set(star.NIGHTLY_REPORTS)
    for name in ["customer_revenue", "regional_sales", "top_customers", "customer_ranking"]:
        assert out[name] == getattr(reports, name)(spark, sf_small).count()


def test_latest_customers_matches_sql(spark, data_root):
    for which in ["sf0.01", "odd"]:
        d = os.path.join(data_root, which)
        compare(star.latest_customers(spark, d), duck(d), star.LATEST_CUSTOMERS_SQL)


def test_columns_are_profiled_without_repeating_rows(spark):
    table = spark.createDataFrame([("b", 1), ("a", 1), (None, 1), ("b", 1)], "name string, n long")
    got = warehouse_files.profile_column("t", table, Field("name", "text"))
    assert tuple(got.first()) == ("t", "name", 4, 1, 2, "a", "b")
    assert "Expand" not in got._jdf.queryExecution().executedPlan().toString()
