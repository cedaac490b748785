"""Approximate nearest neighbours by NN-descent and greedy graph search.

The index is a graph in which every vector knows a few near ones.  It starts
from random projection trees: hyperplanes learned on a bounded sample split all
vectors into leaves, and within a leaf the nearest are found directly.  Rounds
of joins then improve it by the rule that a neighbour of a neighbour is likely
a neighbour: around every vector, its neighbours in both directions are
compared with one another, and each keeps the best it has met.  Rounds go on
until one changes hardly any neighbour.

A query starts at its own place in the graph and searches greedily: it looks at
the neighbours of the best vectors found so far, and again at those of the best
found then, a wider circle each time, until it has looked around all of the
best it knows.

Equal vectors are one node of the graph, which remembers the smallest ids that
share it; so thousands of copies neither crowd each other's neighbour lists nor
hide the smallest ids among ties.  All comparisons use the original components
in double precision, so they also tell apart vectors that are almost equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType
from pyspark.storagelevel import StorageLevel

from ..session import new_work_dir

# Vectors compared directly in one leaf of a tree, about.
LEAF = 1000
# Sampled vectors that the trees' hyperplanes are learned from, at most.
TREE_SAMPLE = 20_000
# The graph is finished when a round changes at most this share of its edges.
SETTLED = 0.001
# Similarities this close may change places when they are computed in another order.
CLOSE = 1e-12


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a column of equally long vectors."""
    if not len(column):
        return np.zeros((0, 1))
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = rows.reshape(len(column), -1)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of all vectors that have a direction: finite and not all zero."""
    good = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
                    & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    kind = "array<float>" if single else "array<double>"
    return vectors.where(good).select(F.col("vec_id").cast("bigint"), F.col("embedding").cast(kind))


def distinct_nodes(vectors: DataFrame, ids: int) -> DataFrame:
    """One row per distinct vector: its smallest id, up to ``ids`` smallest ids, the vector."""
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (vectors.distinct().withColumn("place", place).where(F.col("place") <= ids)
            .groupBy("embedding").agg(F.min("vec_id").alias("node"),
                                      F.sort_array(F.collect_list("vec_id")).alias("members"))
            .select("node", "members", F.col("embedding").alias("unit")))


class ProjectionTree:
    """Hyperplanes that halve a sample again and again; leaves are numbered by their path."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        self.depth, random = depth, np.random.default_rng(seed)
        self.planes: dict[int, tuple[np.ndarray, float]] = {}
        groups = {1: sample}
        for _ in range(depth):
            below = {}
            for path, rows in groups.items():
                if len(rows) > 1:
                    a, b = rows[random.choice(len(rows), 2, replace=False)]
                    plane = a - b
                else:
                    plane = random.standard_normal(sample.shape[1])
                side = rows @ plane
                middle = float(np.median(side)) if len(side) else 0.0
                self.planes[path] = plane, middle
                below[2 * path], below[2 * path + 1] = rows[side <= middle], rows[side > middle]
            groups = below

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        path = np.ones(len(rows), np.int64)
        for _ in range(self.depth):
            for node in np.unique(path).tolist():
                inside = np.flatnonzero(path == node)
                plane, middle = self.planes[node]
                path[inside] = 2 * node + (rows[inside] @ plane > middle)
        return path


def _best(edges: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` most similar distinct ``near`` per node; ties go to the smaller id.

    An edge is fresh if all rows that name it are.
    """
    order = Window.partitionBy("node").orderBy(F.desc("similar"), "near")
    return (edges.groupBy("node", "near").agg(F.max("similar").alias("similar"),
                                              F.min("fresh").alias("fresh"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)
            .drop("place"))


def _around_each(graph: DataFrame, keep: int) -> DataFrame:
    """(node, near, fresh): the neighbours of every node and its most similar followers."""
    followers = _best(graph.select(F.col("near").alias("node"), F.col("node").alias("near"),
                                   "similar", "fresh"), keep)
    return (graph.select("node", "near", "fresh").union(followers.select("node", "near", "fresh"))
            .groupBy("node", "near").agg(F.max("fresh").alias("fresh")))


EDGE = "node bigint, near bigint, similar double, fresh boolean"


def _edges(node, near, similar) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(node, pa.int64()), pa.array(near, pa.int64()), pa.array(similar, pa.float64()),
         pa.array(np.ones(len(node), bool))], ["node", "near", "similar", "fresh"])


def first_graph(nodes: DataFrame, total: int, keep: int, trees: int) -> DataFrame:
    """Neighbours found within the leaves of random projection trees."""
    sample = nodes.select("unit").orderBy(F.xxhash64("node")).limit(TREE_SAMPLE).toArrow()
    units = _matrix(sample.column("unit"))
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / LEAF))))
    forest = nodes.sparkSession.sparkContext.broadcast(
        [ProjectionTree(units, depth, seed) for seed in range(trees)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("unit"))
            for k, tree in enumerate(forest.value):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tree.leaves(rows) * len(forest.value) + k), batch.column("node"),
                     batch.column("unit")], ["leaf", "node", "unit"])

    def compare(table: pa.Table) -> pa.Table:
        ids, rows = table.column("node").to_numpy(), _matrix(table.column("unit"))
        out, most = [], min(keep, len(ids) - 1)
        for at in range(0, len(ids) if most > 0 else 0, 1000):
            similar = rows[at:at + 1000] @ rows.T
            own = np.arange(len(similar))
            similar[own, own + at] = -2
            near = np.argpartition(-similar, most - 1, 1)[:, :most]
            out.append(_edges(np.repeat(ids[at:at + 1000], most), ids[near].ravel(),
                              np.take_along_axis(similar, near, 1).ravel()))
        return pa.Table.from_batches(out, _edges([], [], []).schema)

    kind = nodes.schema["unit"].dataType.simpleString()
    return _best(nodes.select("node", "unit")
                 .mapInArrow(deal, f"leaf bigint, node bigint, unit {kind}")
                 .groupBy("leaf").applyInArrow(compare, EDGE), keep)


def descend(graph: DataFrame, nodes: DataFrame, keep: int) -> DataFrame:
    """One round: compare the neighbours around every node with one another.

    A node takes part with its own neighbours and with its ``keep`` most
    similar followers, as is usual for this method.  Pairs without a fresh edge
    have met in an earlier round.
    """
    around = _around_each(graph, keep)
    around = around.join(around.where("fresh").select("node").distinct(), "node", "left_semi")
    least = graph.groupBy("node").agg(F.min("similar").alias("least"))
    known = nodes.select(F.col("node").alias("near"), "unit").join(
        least.withColumnRenamed("node", "near"), "near")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in (*batches, None):
            if batch is not None:
                whole = pa.Table.from_batches([batch])
                rest = whole if rest is None else pa.concat_tables([rest, whole])
            if rest is None or not rest.num_rows:
                continue
            center = rest.column("node").to_numpy()
            # The last group may go on in the next batch.
            end = len(center) if batch is None else int(np.searchsorted(center, center[-1]))
            ready, rest = rest.slice(0, end), rest.slice(end)
            if end:
                yield from _around(ready)

    def _around(table: pa.Table) -> Iterator[pa.RecordBatch]:
        center, ids = table.column("node").to_numpy(), table.column("near").to_numpy()
        least, fresh = table.column("least").to_numpy(), table.column("fresh").to_numpy()
        begin = np.flatnonzero(np.append(True, center[1:] != center[:-1]))
        size = np.diff(np.append(begin, len(center)))
        for members in np.unique(size[size > 1]).tolist():
            for at in range(0, int((size == members).sum()), 500):
                pick = begin[size == members][at:at + 500, None] + np.arange(members)
                block = _matrix(table.column("unit").take(pa.array(pick.ravel()))).reshape(
                    *pick.shape, -1)
                similar = block @ block.transpose(0, 2, 1)
                similar[:, np.arange(members), np.arange(members)] = -2
                # Only what would improve a node's own list is worth passing on.
                new = fresh[pick][:, :, None] | fresh[pick][:, None]
                group, a, b = np.nonzero(new & (similar > least[pick][:, :, None]))
                yield _edges(ids[pick[group, a]], ids[pick[group, b]], similar[group, a, b])

    found = (around.join(known, "near").repartition("node").sortWithinPartitions("node")
             .select("node", "near", "unit", "least", "fresh").mapInArrow(compare, EDGE))
    return _best(graph.select("node", "near", "similar", F.lit(False).alias("fresh")).union(found),
                 keep)


def build_graph(nodes: DataFrame, folder: str, keep: int = 24, trees: int = 4) -> DataFrame:
    """Neighbour graph of ``nodes`` (node, unit), every round written to ``folder``."""
    spark, total, done = nodes.sparkSession, nodes.count(), 0
    first_graph(nodes, total, keep, trees).write.parquet(f"{folder}/graph0")
    while True:
        graph = spark.read.parquet(f"{folder}/graph{done}")
        changed, edges = graph.agg(F.count_if("fresh"), F.count("*")).first()
        if changed <= SETTLED * edges:
            return graph
        done += 1
        descend(graph, nodes, keep).write.parquet(f"{folder}/graph{done}")


def adjacency(graph: DataFrame, nodes: DataFrame, keep: int) -> DataFrame:
    """Per node: its neighbours and its most similar followers, with their vectors."""
    return (_around_each(graph, keep).select("node", "near")
            .join(nodes.select(F.col("node").alias("near"), "unit"), "near")
            .groupBy("node").agg(F.collect_list(F.struct("near", "unit")).alias("around")))


def search(queries: DataFrame, around: DataFrame, folder: str,
           circles: tuple[int, ...]) -> DataFrame:
    """Greedy search for ``queries`` (query_id, unit, start): the best nodes per query.

    In each hop the neighbours of the best nodes so far are looked at, of as
    many as ``circles`` says; the last circle is repeated until nothing in it
    is new for any query.  The queries travel to the nodes' neighbour
    lists, and only what may still count for a query comes back.
    """
    spark, width = queries.sparkSession, max(circles)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column("around")
                near, unit = lists.flatten().flatten()
                row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                similar = np.einsum("nd,nd->n", _matrix(part.column("unit"))[row], _matrix(unit))
                good = np.flatnonzero(similar >= part.column("worst").to_numpy()[row])
                yield pa.RecordBatch.from_arrays(
                    [part.column("query_id").take(pa.array(row[good])), near.take(pa.array(good)),
                     pa.array(similar[good])], ["query_id", "near", "similar"])

    order = Window.partitionBy("query_id").orderBy(F.desc("similar"), "near")
    pool = queries.select("query_id", F.col("start").alias("near"),
                          F.lit(1.0).alias("similar"), F.lit(False).alias("done"),
                          F.lit(1).alias("place"))
    for hop, circle in enumerate(chain(circles, repeat(width))):
        worst = pool.groupBy("query_id").agg(
            F.when(F.count("*") >= width, F.min("similar")).otherwise(F.lit(-2.0))
            .alias("worst"))
        now = (F.col("place") <= circle) & ~F.col("done")
        found = (pool.where(now).select("query_id", F.col("near").alias("node"))
                 .join(queries.select("query_id", "unit").join(worst, "query_id"), "query_id")
                 .join(around, "node").select("query_id", "unit", "worst", "around")
                 .mapInArrow(measure, "query_id bigint, near bigint, similar double"))
        (pool.select("query_id", "near", "similar", (F.col("done") | now).alias("done"))
         .union(found.withColumn("done", F.lit(False)))
         .groupBy("query_id", "near").agg(F.max("similar").alias("similar"),
                                          F.max("done").alias("done"))
         .withColumn("place", F.row_number().over(order)).where(F.col("place") <= width)
         .write.parquet(f"{folder}/hop{hop}"))
        pool = spark.read.parquet(f"{folder}/hop{hop}")
        if pool.where("not done").isEmpty():
            return pool


def nearest(vectors: DataFrame, is_query: Column, count: int = 5, keep: int = 24,
            circles: tuple[int, ...] = (60, 200, 400, 400)) -> DataFrame:
    """The ``count`` nearest other vectors of every query, by cosine.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id.  Returns query_id, rank (from 1), vec_id and score, nearest first,
    ties to the smaller vec_id.  Vectors that are null, zero or hold null or
    non-finite components take no part.  Exactly repeated rows count once.
    With fewer candidates than ``count`` all that are found come back, an
    empty table gives an empty result, and other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "neighbours")
    usable(vectors).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    distinct_nodes(vectors, count + 1).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    graph = build_graph(nodes, folder, keep)
    # Every hop of the search joins these lists, so they stay dealt out by node.
    around = adjacency(graph, nodes, keep).persist(StorageLevel.DISK_ONLY)
    around.count()

    asked = vectors.where(is_query).distinct()
    same = vectors.groupBy("embedding").agg(F.min("vec_id").alias("start"))
    queries = (asked.withColumnRenamed("vec_id", "query_id").join(same, "embedding")
               .join(nodes.select(F.col("node").alias("start"), "unit"), "start"))
    queries.write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    pool = search(queries.select("query_id", "unit", "start"), around, folder, circles)
    around.unpersist()
    # The query's own node and ``count`` others hold the nearest, and so may all that are as close.
    last = pool.where(F.col("place") <= count + 1).groupBy("query_id").agg(
        F.min("similar").alias("last"))
    pool = pool.join(last, "query_id").where(F.col("similar") >= F.col("last") - CLOSE)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.array(batch.column(c).to_pylist(), np.float64).reshape(batch.num_rows, -1)
                    for c in ("asked", "there"))
            length = lambda v: np.sqrt((v * v).sum(1))
            score = (a * b).sum(1) / (length(a) * length(b))
            yield pa.RecordBatch.from_arrays(
                [batch.column("query_id"), batch.column("vec_id"), pa.array(score)],
                ["query_id", "vec_id", "score"])

    met = (pool.join(nodes.select(F.col("node").alias("near"), "members"), "near")
           .select("query_id", F.explode("members").alias("vec_id"))
           .where("vec_id != query_id").distinct())
    scored = (met.join(vectors.withColumnRenamed("embedding", "there").distinct(), "vec_id")
              .join(queries.select("query_id", F.col("embedding").alias("asked")), "query_id")
              .select("query_id", "vec_id", "asked", "there")
              .mapInArrow(measure, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
