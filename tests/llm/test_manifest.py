"""The dataset manifest against a plain recursive hash tree."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from tillroll.llm.manifest import folded, manifest, proof_digest, row_digest

FIELDS = ["doc_id", "source", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """Root of ordered digests and, per node, its siblings' digests up to the root."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
    root, above = climb([sha("".join(run)) for run in runs])
    return root, [[run[:k] + run[k + 1:], *above[r]] for r, run in enumerate(runs)
                  for k in range(len(run))]


def brute(rows):
    order = lambda v: (v is not None, v if v is not None else 0)
    text = lambda v: (v is not None, (v or "").encode())
    rows = sorted(rows, key=lambda r: (text(r[1]), order(r[0]), leaf_of(r)))
    trees = [[leaf_of(r) for r in own] for _, own in groupby(rows, key=lambda r: r[1])]
    built = [climb(leaves) for leaves in trees]
    root, above = climb([subroot for subroot, _ in built])
    return sorted((leaf, subroot, root, sha("".join(d for level in path + upper for d in level)))
                  for leaves, (subroot, paths), upper in zip(trees, built, above)
                  for leaf, path in zip(leaves, paths))


def check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    docs = docs.withColumns({"digest": F.lit("x"), "path": F.lit(1), "tree": F.lit(2)})
    changed = row_digest(F.col("doc_id"), F.col("source"), F.lit("changed"))
    found = manifest(docs, FIELDS, carried={"changed": changed}).select(
        "*", proof_digest(F.col("path")).alias("proof"),
        folded(F.col("leaf"), F.col("path")).alias("same"),
        folded(F.col("changed"), F.col("path")).alias("other")).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == brute(rows)
    assert all(r["same"] == r["root"] != r["other"] for r in found)


def test_trees_of_all_heights(spark):
    sizes = {None: 1, "": 2, "a": 16, "b": 17, "ä": 300, "z": 33}
    rows = [(k * 7 % size, source, f"text {k}") for source, size in sizes.items() for k in range(size)]
    # Odd rows: missing keys and texts, one key twice, one row three times.
    rows += [(None, "z", None), (None, "z", "x"), (5, "z", "other"), *[(9, "b", "again")] * 3]
    check(spark, rows)


def test_more_groups_than_one_run(spark):
    check(spark, [(k, f"source {k % 40}", "x" * k) for k in range(90)])


def test_one_row_is_the_root_and_no_rows_give_none(spark):
    check(spark, [(1, None, None)])
    assert not manifest(spark.createDataFrame([], "doc_id long, source string, text string"),
                        FIELDS).collect()
