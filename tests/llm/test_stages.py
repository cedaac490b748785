"""Pipeline stages on documents with missing and shared ids."""

from pyspark.sql import functions as F

from tillroll.llm.stages import keep_one_of_each


def test_one_of_each_group_stays_whatever_its_id(spark):
    # Made up: texts of their own, copies, and ids that are missing or used twice.
    text = {name: " ".join(f"{name}{k}" for k in range(30)) for name in "abcdef"}
    made = [(None, text["a"]), (None, text["b"]), (1, text["c"]), (1, text["d"]), (5, text["e"]),
            (3, text["e"]), (None, text["e"]), (7, text["f"]), (7, text["f"]), (None, text["b"]),
            (8, None), (8, None), (9, ""), (None, "")]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(
        [(None, text["a"]), (None, text["b"]), (1, text["c"]), (1, text["d"]), (3, text["e"]),
         (7, text["f"]), (8, None), (9, ""), (None, "")], key=repr)


def test_other_columns_stay_whatever_their_names(spark):
    docs = spark.createDataFrame([(1, "a b c", 7, "x"), (2, "a b c", 8, "y"), (3, None, None, None)],
                                 "doc_id long, text string, _row long, doc string")
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c", 7, "x"), (3, None, None, None)]


def test_texts_stay_in_place_when_copies_are_dropped(spark):
    # Made up: short texts, every tenth a copy of the one before.
    made = F.concat_ws(" ", *[F.concat(F.lit(w), F.col("id") - (F.col("id") % 10 == 9).cast("int"))
                              for w in "abcdef"])
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), made.alias("text"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20k")
    try:
        kept = keep_one_of_each(spark, docs, "")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        found = {r["doc_id"] for r in kept.select("doc_id").collect()}
    finally:
        spark.conf.set(limit, before)
    assert "hashpartitioning" not in plan
    assert found == {k for k in range(20_000) if k % 10 != 9}
