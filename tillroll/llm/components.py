"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(node, root): every linked node with the smallest node it can reach.

    ``links`` has the columns a and b.  Each round ties the larger neighbours
    of every node to its smallest one, then the smaller ones; both keep what
    is connected connected, and the graph becomes a star per component in few
    rounds.  Rounds are written to ``folder``, so nothing is computed twice.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where(
        "u != v").distinct()
    edges.write.parquet(f"{folder}/round0")
    step, before = 0, None
    while True:
        edges = spark.read.parquet(f"{folder}/round{step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % (1 << 40))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest).where("u != v").distinct())
        step += 1
        small.write.parquet(f"{folder}/round{step}")
