"""Language identification on held-out documents and odd rows."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tillroll.llm.labelled import fold_of
from tillroll.llm.language_id import codewords, feature_blocks, identify_languages


def test_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    found = identify_languages(docs, fold_of(3) != 1).where(fold_of(3) == 1).join(
        docs.select("doc_id", "lang"), "doc_id").where("lang is not null").collect()
    right = sum(r["lang"] == r["lang_pred"] for r in found)
    assert len(found) > 300 and right >= 0.99 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)


def made_up(languages):
    """Made-up languages that each use a few syllables of their own."""
    random, parts = np.random.default_rng(1), [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "rlnst"]
    rows = []
    for k in range(languages):
        own = random.choice(parts, 12)
        rows += [(100 * k + i, " ".join("".join(random.choice(own, 2)) for _ in range(40)), f"l{k:02}")
                 for i in range(20)]
    return rows


def test_more_languages_than_simple_codes_hold(spark):
    rows = made_up(12)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = {r["doc_id"]: r["lang_pred"] for r in
             identify_languages(docs, F.col("doc_id") % 2 == 0).collect()}
    assert sum(found[k] == lang for k, _, lang in rows if k % 2) >= 0.95 * len(rows) / 2


def test_codewords_differ_in_several_bits():
    for languages in (3, 4, 5, 6, 30):
        code = codewords(languages)
        apart = [(a != b).sum() for k, a in enumerate(code) for b in code[:k]]
        assert min(apart) >= {3: 2, 4: 4, 5: 8}.get(languages, 6)


def test_texts_are_counted_apart():
    texts = ["", "ab", None, "ba ab", "12 3", "ab"]
    together = np.concatenate(list(feature_blocks(pa.array(texts))))
    alone = np.concatenate([next(feature_blocks(pa.array([t], pa.string()))) for t in texts])
    assert (together == alone).all() and not together[[0, 2, 4]].any()


def test_odd_texts(spark):
    rows = [(0, None, "aa"), (1, "", "aa"), (2, "12 !? ½", "aa"), (3, "lala lulu " * 30_000, "aa"),
            (4, "titi toto", "bb"), (5, "titi toto", None), (5, "titi toto", None), (6, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns(
        {"score": F.lit("x"), "spoken": F.lit(1), "has_letter": F.lit(2)})
    found = identify_languages(docs, F.lit(True)).collect()
    assert sorted((r["doc_id"], r["lang_pred"]) for r in found if r["doc_id"] < 6) == [
        (0, "und"), (1, "und"), (2, "und"), (3, "aa"), (4, "bb"), (5, "bb"), (5, "bb")]
    assert {r["lang_pred"] for r in found if r["doc_id"] == 6} <= {"aa", "bb"}
    untaught = identify_languages(docs, F.lit(False)).collect()
    assert len(untaught) == 8 and {r["lang_pred"] for r in untaught} == {"und"}
    assert {r["lang_pred"] for r in identify_languages(docs, F.col("doc_id") == 4).collect()} == {"und", "bb"}
    assert not identify_languages(docs.where("false"), F.lit(True)).collect()
