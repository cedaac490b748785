"""A manifest of a dataset as a hash tree, with a proof for every row.

Every row is a leaf.  The leaves of a group (a source) are ordered by a key and
hashed together in runs of 16, the results again, and so on to the group's
root; the groups' roots are joined in the same way to the root of the dataset.
Whoever knows that root can check a single row with the digests beside its way
up, without reading any other row.

A level is one window over its nodes.  Columns with fixed offsets before and
after a node, masked by its slot and the length of its run, hold its siblings,
and the first node of a run hashes all of it into their parent.  A level has a
sixteenth of the rows below it.  No window holds more than one run, so a source
with most of the documents is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir

FAN_OUT = 16


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as lower-case hex text."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field is ``-`` if null, else its length in bytes, ``:``, its text."""
    texts = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(nodes: DataFrame, group: list[str], order: list[str], folder: str) -> DataFrame:
    """Replace ``group`` and ``order`` by tree, at and n: the group, the place in it, its size.

    The rows are written sorted over all tasks.  Ids that rise with the written
    order give the places once the part of each group in each written partition
    is known; that table has a row per group and partition.  Trees are numbered
    in the order of their groups, null first.
    """
    rows = _stored(nodes.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
                   .withColumn("id", F.monotonically_increasing_id())
                   .withColumn("part", F.shiftright("id", 33)), f"{folder}/rows")
    of_group = Window.partitionBy(*group)
    earlier = of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = _stored(
        rows.groupBy(*group, "part").agg(F.min("id").alias("first"), F.count("*").alias("rows"))
        .select(*[F.col(c).alias(f"_{c}") for c in group], F.col("part").alias("_part"),
                F.min("first").over(of_group).alias("tree"), F.sum("rows").over(of_group).alias("n"),
                (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")),
        f"{folder}/parts")
    same = F.col("part") == F.col("_part")
    for column in group:
        same &= F.col(column).eqNullSafe(F.col(f"_{column}"))
    kept = [c for c in nodes.columns if c not in group + order or c == "digest"]
    return rows.join(parts, same).select("tree", (F.col("id") + F.col("shift")).alias("at"), "n", *kept)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add run, and left and right: the digests before and after a node in its run."""
    slot = F.col("at") % FAN_OUT
    length = F.least(F.lit(FAN_OUT), F.col("n") - F.col("at") + slot)
    run = Window.partitionBy("tree", "run").orderBy("at")
    left = [F.when(slot >= k, F.lag("digest", k).over(run)) for k in range(FAN_OUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(run)) for k in range(1, FAN_OUT)]
    return (nodes.withColumn("run", F.floor(F.col("at") / FAN_OUT))
            .withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)}))


def _levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The written nodes of every level, leaves first; a tree ends at its level of one node."""
    levels = [_stored(leaves, f"{folder}/0")]
    most = levels[0].agg(F.max("n")).first()[0] or 0
    while most > 1:
        parents = (_with_siblings(levels[-1].where("n > 1").select("tree", "at", "n", "digest"))
                   .where(F.col("at") % FAN_OUT == 0)
                   .select("tree", F.col("run").alias("at"), F.ceil(F.col("n") / FAN_OUT).alias("n"),
                           digest(F.col("digest"), F.col("right")).alias("digest")))
        levels.append(_stored(parents, f"{folder}/{len(levels)}"))
        most = -(-most // FAN_OUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree, with the level that it stands on."""
    found = [level.where("n = 1").select("tree", "digest", F.lit(k).alias("level"))
             for k, level in enumerate(levels)]
    for other in found[1:]:
        found[0] = found[0].unionByName(other)
    return found[0]


def _with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, their siblings on every level up to the root, and the roots.

    ``tops`` has tree, level, path, subroot and root of every tree.  Going
    down, each node takes the path of its parent and puts its own siblings in
    front; the window and the join need the same partitioning, so the siblings
    themselves are never shuffled.
    """
    known = ["path", "subroot", "root"]
    above = None
    for k in reversed(range(len(levels))):
        ends = tops.where(F.col("level") == k).select(
            F.col("tree").alias("_tree"), F.lit(0).cast("bigint").alias("_run"), *known)
        above = ends if above is None else ends.unionByName(
            above.select(F.col("tree").alias("_tree"), F.col("at").alias("_run"), *known))
        nodes = _with_siblings(levels[k])
        own = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.array())
        above = (nodes.join(above, (F.col("tree") == F.col("_tree")) & (F.col("run") == F.col("_run")))
                 .withColumn("path", F.concat(own, "path"))
                 .select(*levels[k].columns, *known))
    return above


def manifest(docs: DataFrame, fields: list[str], group: str = "source", order: str = "doc_id",
             carried: dict[str, Column] | None = None) -> DataFrame:
    """The hash tree of ``docs`` as one row per document.

    Returns ``order``, the columns ``carried``, leaf (digest of the ``fields``),
    subroot (of its ``group``), root (of all) and path: per level the digests
    before and after the node in its run.  A null group comes first and is a
    group of its own, as is the empty text; null keys come first in their
    group.  Rows with equal keys are ordered by their digests, so repeated rows
    are leaves of their own and the result does not depend on the input's
    order.  A single leaf is its group's root, a single group the root of all.
    An empty table gives an empty manifest.  Other columns are ignored.
    """
    folder = new_work_dir(docs.sparkSession, "manifest")
    carried = {order: docs[order]} | (carried or {})
    leaves = docs.select(docs[group].alias("group"), docs[order].alias("key"),
                         row_digest(*[docs[c] for c in fields]).alias("digest"),
                         F.struct(*[c.alias(name) for name, c in carried.items()]).alias("row"))
    # Written first: sorting samples its input.  The row number spreads repeated rows.
    leaves = _stored(leaves.withColumn("number", F.monotonically_increasing_id()), f"{folder}/leaves")
    levels = _levels(_placed(leaves, ["group"], ["key", "digest", "number"], f"{folder}/order"),
                     f"{folder}/levels")

    roots = _stored(_tops(levels).withColumn("all", F.lit(0)), f"{folder}/roots")
    upper = _levels(_placed(roots.withColumnsRenamed({"tree": "source", "level": "height"})
                            .withColumn("subtree", F.col("source")), ["all"], ["source"],
                            f"{folder}/upper_order"), f"{folder}/upper")
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    top = _tops(upper).select("tree", "level", no_path.alias("path"), F.lit("").alias("subroot"),
                              F.col("digest").alias("root"))
    ends = _stored(_with_paths(upper, top).select(
        F.col("subtree").alias("tree"), F.col("height").alias("level"), "path",
        F.col("digest").alias("subroot"), "root"), f"{folder}/ends")
    return _with_paths(levels, ends).select("row.*", F.col("digest").alias("leaf"), "subroot",
                                            "root", "path")


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level."""
    return digest(F.concat_ws("", F.transform(path, lambda step: F.concat(step["left"], step["right"]))))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda below, step: digest(step["left"], below, step["right"]))
