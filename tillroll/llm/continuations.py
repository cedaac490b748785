"""How texts go on after the same two words, learned from a whole corpus.

Texts are cut into stretches at places that their words decide: after the first
two words, and wherever the hash of the last two words falls into one class out
of ``MEAN_WORDS``.  Equal passages are therefore cut alike wherever they stand.
For every context (the two words before a stretch) a Spark table counts the
stretches that followed it in different documents, so what is learned grows with
the corpus.

A text is then told one more bit per known context: whether it goes on with the
most frequent stretch.  The chance of that bit follows from a gate, which
combines how often that stretch and its closest rival were seen with the last
such bit of the text; it is learned from all documents that count.  A document
never counts for itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import hot_keys
from .textbytes import hash_spans, mix, sequence_hashes

MEAN_WORDS = 16
# Counts are told apart by powers of two up to this one.
MOST_STEPS = 7


def stretches(words: np.ndarray, first: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, context, stretch) of the stretches of all rows.

    ``words`` are the word hashes of all rows; row i has those from ``first[i]``.
    A context counts once per row, where it occurs first.
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(words)) - first[row]
    before = np.zeros(len(words), np.uint64)
    before[2:] = sequence_hashes(words, 2)[:-1]
    start = np.flatnonzero((place == 2) | ((place > 2) & (before % np.uint64(MEAN_WORDS) == 0)))
    end = np.minimum(np.append(start[1:], len(words)), first[row[start] + 1])[:len(start)]
    _, once = np.unique(mix(before[start] + mix(row[start])), return_index=True)
    once.sort()
    start, end = start[once], end[once]
    value = (hash_spans(words, start, end) >> np.uint64(32)).astype(np.uint32)
    return start, end, before[start].view(np.int64), value.view(np.int32)


def most_frequent(places: DataFrame) -> DataFrame:
    """context and ``top``: its most frequent stretches as (n, stretch).

    With three of them, the first two are still known when a document's own is taken out.
    """
    counts = places.groupBy("context", "stretch").agg(F.count("*").alias("n"))
    order = Window.partitionBy("context").orderBy(F.desc("n"), F.desc("stretch"))
    return (counts.withColumn("place", F.row_number().over(order)).where("place <= 3")
            .groupBy("context")
            .agg(F.collect_list(F.struct("n", "stretch")).alias("top")))


def log_gains(scored: DataFrame, folder: str) -> DataFrame:
    """row and ``gain``: what continuations add to the natural log probability of a text.

    ``scored`` has row, learned, and for every stretch its context, hash and
    natural log probability when spelled (arrays contexts, stretches, costs).
    """
    spark = scored.sparkSession
    places = (scored.select("row", "learned",
                            F.posexplode(F.arrays_zip("contexts", "stretches", "costs")))
              .select("row", "learned", "pos", F.col("col.contexts").alias("context"),
                      F.col("col.stretches").alias("stretch"), F.col("col.costs").alias("cost")))
    top = most_frequent(places.where("learned"))
    # Contexts that fill a task alone are at most as many as tasks; their rows stay where they are.
    hot = hot_keys(places, "context")
    met = places.where(~F.col("context").isin(hot)).join(top, "context")
    if hot:
        few = most_frequent(places.where(F.col("learned") & F.col("context").isin(hot)))
        met = met.union(places.where(F.col("context").isin(hot)).join(F.broadcast(few), "context"))

    own = lambda x: (F.col("learned") & (x["stretch"] == F.col("stretch"))).cast("int")
    others = F.sort_array(F.transform("top", lambda x: F.struct(
        (x["n"] - own(x)).alias("n"), x["stretch"].alias("stretch"))), asc=False)
    steps = lambda n: F.least(F.ceil(F.log2(n + 1)), F.lit(MOST_STEPS))
    in_text = Window.partitionBy("row").orderBy("pos")
    (met.select("row", "learned", "pos", "stretch", "cost",
                F.get(others, F.lit(0)).alias("best"),
                F.coalesce(F.get(others, F.lit(1))["n"], F.lit(0)).alias("rival"))
     .where("best.n > 0")
     .select("row", "learned", "pos", "cost", (F.col("best.stretch") == F.col("stretch")).alias("hit"),
             (steps(F.col("best.n")) * 10 + steps(F.col("rival"))).alias("seen"))
     .withColumn("last", F.coalesce(F.lag(F.col("hit").cast("int")).over(in_text), F.lit(2)))
     .select("row", "learned", "cost", "hit", (F.col("seen") * 10 + F.col("last")).cast("int").alias("gate"))
     .write.parquet(f"{folder}/continued"))
    bits = spark.read.parquet(f"{folder}/continued")
    chances = (bits.where("learned").groupBy("gate")
               .agg(((F.sum(F.col("hit").cast("int")) + 0.4) / (F.count("*") + 0.8)).alias("chance")))
    chance = F.coalesce("chance", F.lit(0.5))
    gain = F.when(F.col("hit"), F.log(chance + (1 - chance) * F.exp("cost")) - F.col("cost")
                  ).otherwise(F.log(1 - chance))
    # One row per gate: a few hundred at most.
    return bits.join(F.broadcast(chances), "gate", "left").groupBy("row").agg(F.sum(gain).alias("gain"))
