"""Near-duplicate groups by a similarity join on parity sketches.

A document is the set of its word shingles.  If two sets are similar, they
differ in a bounded number of shingles.  The shingles of a set are dealt into
more parts than that, by hash, and each part is folded into one number by XOR.
Every shingle that only one of the sets has changes one part of its sketch, so
the number of different parts never exceeds the number of different shingles,
and similar sets agree in several parts.  Joining on equal parts therefore
misses no similar pair.

How many differences are allowed depends on the size, so sets are compared per
band of sizes; a set takes part in its own band and, as the larger one, in the
band below.  Of its parts it needs only as many as differences are allowed plus
one, and takes those with the most shingles, as they are shared least by chance.

Sets that meet in a part are compared by bit sketches, in which every shingle
flips one bit: they bound the differences from below.  Pairs within the bound
are verified on their shingles.  Where many sets meet, they are not all paired,
and only a spanning tree of the nearest ones is verified.  If some edge of a tree turns out to be no link, all pairs between
the remaining components that the bound allows are verified as well.  Equal
sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .components import connected
from .textbytes import Words, mix, shingle_sets, slices

# Groups of up to this many sets that share a part are paired directly.
FEW = 12
# Larger groups are dealt into blocks of about this many sets; a task compares two of them.
BLOCK = 4096
# Bits of the table that tells tasks which sets to hand on; it is sent to all of them.
FILTER_BITS = 26


@cache
def bands(percent: int) -> np.ndarray:
    """Least size of each band; similar sets lie in one band or in neighbouring ones."""
    least = [1]
    while least[-1] < 1 << 40:
        least.append(100 * least[-1] // percent + 1)
    return np.array(least)


def set_ids(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number per set, equal for equal sets."""
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    size = np.diff(first).astype(np.uint64)
    return mix(running[first[1:]] - running[first[:-1]] + size).view(np.int64)


def part_keys(values: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of the parts under which each set looks for similar ones."""
    size, least = np.diff(first), bands(percent)
    band = np.searchsorted(least, size, "right") - 1
    row = np.repeat(np.arange(len(size)), size)
    folded = mix(values ^ np.uint64(0x5851F42D4C957F2D))
    rows, keys, short = [], [], []
    for below in (0, 1):
        level = band - below
        use = (size > 0) & (level >= 0)
        level = np.maximum(level, 0)
        allowed = (100 - percent) * (least[level + 1] - 1) // percent
        parts = allowed + 1 + (allowed + 3) // 4
        # Values ascend within a set, so those of one part are neighbours.
        part = ((values >> np.uint64(32)) * parts[row].astype(np.uint64)) >> np.uint64(32)
        new = np.ones(len(values), bool)
        new[1:] = (part[1:] != part[:-1]) | (row[1:] != row[:-1])
        begin = np.flatnonzero(new)
        if not len(begin):
            continue
        content = np.bitwise_xor.reduceat(folded, begin)
        count = np.diff(np.append(begin, len(values)))
        owner = row[begin]
        salt = (level[owner].astype(np.uint64) << np.uint64(32)) | part[begin]
        key = mix(content ^ mix(salt))
        order = np.lexsort((key, -count, owner))
        owner, key = owner[order], key[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        keep = (place <= allowed[owner]) & use[owner]
        rows.append(owner[keep])
        keys.append(key[keep])
        short.append(np.flatnonzero(use & (np.bincount(owner, minlength=len(size)) <= allowed)))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Two sets with few parts in use may agree only in empty ones. They share one of their
    # first shingles in hash order, as so many would otherwise differ.
    few = np.unique(np.concatenate(short))
    most = size[few] * (100 - percent) // 100 + 1
    place = np.arange(int(most.sum())) - np.repeat(np.cumsum(most) - most, most)
    rows.append(np.repeat(few, most))
    keys.append(mix(folded[np.repeat(first[few], most) + place] + np.uint64(1 << 62)))
    return np.concatenate(rows), np.concatenate(keys).view(np.int64)


def bit_sketch(values: np.ndarray) -> bytes:
    """Parity bits of a set: each value flips one. Two to four bits a value, by powers of two."""
    width = 1 << max(9, (2 * len(values)).bit_length())
    bits = np.bincount((mix(values) & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(bool)).tobytes()


def _folded(sketch: np.ndarray, width: int) -> np.ndarray:
    """A sketch at a smaller width: bits that fall together are added without carry."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, width), 0)


def _differences(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches ^ one).sum(1, dtype=np.int64)


def spanning_edges(sketches: np.ndarray, size: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges of a minimum spanning forest over sets that may be similar (Prim's method)."""
    left = np.arange(1, len(size))
    best = np.full(len(left), np.iinfo(np.int64).max)
    link, now, edges = np.zeros(len(left), np.int64), 0, []
    while len(left):
        apart = _differences(sketches[left], sketches[now])
        # Compared by the share of differences, as the allowed number depends on the sizes.
        share = (apart << 20) // (size[left] + size[now])
        nearer = share < best
        best[nearer], link[nearer] = share[nearer], now
        k = int(np.argmin(best))
        if best[k] * (100 + percent) <= (100 - percent) << 20:
            edges.append((int(link[k]), int(left[k])))
        now = int(left[k])
        left, best, link = (np.delete(x, k) for x in (left, best, link))
    return edges


def crossing_edges(sketches: np.ndarray, size: np.ndarray, root: np.ndarray,
                   percent: int) -> list[tuple[int, int]]:
    """All pairs of sets in different components that may be similar."""
    edges = []
    for k in range(len(size) - 1):
        apart = _differences(sketches[k + 1:], sketches[k])
        near = apart * (100 + percent) <= (100 - percent) * (size[k + 1:] + size[k])
        edges += [(k, int(j) + k + 1) for j in np.flatnonzero(near & (root[k + 1:] != root[k]))]
    return edges


class SketchJoin:
    """One similarity join over (doc_id, text); ``percent`` is the least Jaccard similarity."""

    def __init__(self, docs: DataFrame, words: int, percent: int):
        self.docs = docs.select(F.col("doc_id").cast("bigint"), "text")
        self.spark, self.words, self.percent = docs.sparkSession, words, percent
        self.folder = new_work_dir(self.spark, "near-duplicates")

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def members(self) -> DataFrame:
        """doc_id, number of shingles and set id of every document."""
        n = self.words

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    values, first = shingle_sets(Words(part.column("text")), n)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(np.diff(first)),
                         pa.array(set_ids(values, first))], ["doc_id", "n_shingles", "set_id"])

        return self.docs.mapInArrow(describe, "doc_id bigint, n_shingles bigint, set_id bigint")

    def meetings(self) -> DataFrame:
        """Where different sets share a key: pairs (a, b) of few sets, and larger crowds.

        A pair has no ``key``; a crowd has a row with its ``key`` and no ``b`` for each set.
        """
        n, percent = self.words, self.percent

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    values, first = shingle_sets(Words(part.column("text")), n)
                    ids = set_ids(values, first)
                    _, once = np.unique(ids, return_index=True)  # copies nearby count once
                    row, key = part_keys(values, first, percent)
                    keep = np.isin(row, once)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[keep]), pa.array(ids[row[keep]])], ["key", "set_id"])

        def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Rows come sorted, so the sets of a key are neighbours.
            key, own = np.zeros(0, np.int64), np.zeros(0, np.int64)
            held = 0  # leading rows of a crowd that were already handed on
            for batch in _with_end(batches):
                if batch is not None:
                    key = np.append(key, batch.column("key").to_numpy())
                    own = np.append(own, batch.column("set_id").to_numpy())
                if not len(key):
                    continue
                new = np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))
                key, own = key[new], own[new]
                begin = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
                size = np.diff(np.append(begin, len(key)))
                crowded = np.repeat(size > FEW, size)
                # The last key may go on in the next batch; few sets wait for that.
                end = len(key) if batch is None or crowded[-1] else int(begin[-1])
                crowd = np.flatnonzero(crowded[held:end]) + held
                pairs = []
                for k in range(1, FEW):
                    same = (key[k:end] == key[:max(end - k, 0)]) & ~crowded[k:end]
                    pairs.append(np.flatnonzero(same) + [[0], [k]])
                a, b = own[np.concatenate(pairs, 1)]
                if len(a) + len(crowd):
                    none = pa.nulls(len(a), pa.int64()), pa.nulls(len(crowd), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.concat_arrays([none[0], pa.array(key[crowd])]),
                         pa.array(np.append(a, own[crowd])),
                         pa.concat_arrays([pa.array(b), none[1]])], ["key", "a", "b"])
                # Enough of an open crowd stays to know it as one.
                held = FEW + 1 if end == len(key) and crowded[-1] else 0
                key, own = key[end - held:], own[end - held:]

        return (self.docs.mapInArrow(deal, "key bigint, set_id bigint").repartition("key")
                .sortWithinPartitions("key", "set_id")
                .mapInArrow(meet, "key bigint, a bigint, b bigint"))

    def sets_of(self, wanted: DataFrame, sketched: bool = False) -> DataFrame:
        """The sets with the ids ``wanted`` (and a few others), once each, from the texts.

        Each comes with its size and its shingles or, if ``sketched``, its bit sketch.
        """
        n, mask = self.words, (1 << FILTER_BITS) - 1
        slot = F.col("set_id").bitwiseAND(mask)
        table = (wanted.select(F.shiftright(slot, 6).alias("at"), slot.bitwiseAND(63).alias("bit"))
                 .groupBy("at").agg(F.expr("bit_or(shiftleft(1L, cast(bit as int)))").alias("bits"))
                 .toArrow())  # at most 2 ** (FILTER_BITS - 6) rows
        bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        bits[table.column("at").to_numpy()] = table.column("bits").to_numpy()
        shared = self.spark.sparkContext.broadcast(bits)

        def hand_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = shared.value
            for batch in batches:
                for part in slices(batch):
                    values, first = shingle_sets(Words(part.column("text")), n)
                    ids, once = np.unique(set_ids(values, first), return_index=True)
                    at = ids & mask
                    for k in np.flatnonzero(bits[at >> 6] >> (at & 63) & 1).tolist():
                        own = values[first[once[k]]:first[once[k] + 1]]
                        data = bit_sketch(own) if sketched else own.tobytes()
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(ids[k:k + 1]), pa.array([len(own)]), pa.array([data], pa.binary())],
                            ["set_id", "size", "bits" if sketched else "shingles"])

        kind = f"set_id bigint, size bigint, {'bits' if sketched else 'shingles'} binary"
        return self.docs.mapInArrow(hand_on, kind).dropDuplicates(["set_id"])

    def possible(self, pairs: DataFrame, sketches: DataFrame) -> DataFrame:
        """The ``pairs`` (a, b) whose bit sketches do not already show too many differences."""
        percent = self.percent

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near = []
                for x, y, most in zip(batch.column("x"), batch.column("y"),
                                      batch.column("sizes").to_pylist()):
                    x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                    width = min(len(x), len(y))
                    apart = int(np.bitwise_count(_folded(x, width) ^ _folded(y, width)).sum())
                    near.append(apart * (100 + percent) <= (100 - percent) * most)
                yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

        side = lambda key, bits, size: sketches.select(
            F.col("set_id").alias(key), F.col("bits").alias(bits), F.col("size").alias(size))
        return (pairs.join(side("a", "x", "m"), "a").join(side("b", "y", "n"), "b")
                .select("a", "b", "x", "y", (F.col("m") + F.col("n")).alias("sizes"))
                .mapInArrow(compare, "a bigint, b bigint"))

    def verify(self, pairs: DataFrame, name: str) -> DataFrame:
        """``pairs`` (a, b) with ``linked``: whether they reach the similarity.

        Only now are the shingles of their sets taken from the texts.
        """
        percent, pairs = self.percent, self.stored(pairs, f"{name}-pairs")
        if pairs.isEmpty():
            return pairs.withColumn("linked", F.lit(False))
        ends = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
        sets = self.stored(self.sets_of(ends), f"{name}-sets")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                linked = []
                for x, y in zip(batch.column("x"), batch.column("y")):
                    x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                    both = np.sort(np.concatenate([x, y]))
                    common = int((both[1:] == both[:-1]).sum())
                    linked.append(100 * common >= percent * (len(both) - common))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                    ["a", "b", "linked"])

        side = lambda key, name: sets.select(F.col("set_id").alias(key),
                                             F.col("shingles").alias(name))
        return self.stored(
            pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(compare, "a bigint, b bigint, linked boolean"), name)

    def crowd_pairs(self, crowds: DataFrame, sketches: DataFrame,
                    roots: DataFrame | None = None) -> DataFrame:
        """Pairs to verify among many sets that share a key: see ``spanning_edges``.

        With ``roots`` (set_id, root) it is all possible pairs between components.
        """
        percent, all_pairs = self.percent, roots is not None
        # A task sees two blocks of a crowd. Forests over all pairs of blocks together hold one
        # over the whole crowd, as an edge that a part can do without is not needed at all.
        blocks = F.ceil(F.col("n") / BLOCK).cast("int")
        others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1),
                          lambda x: (x != F.col("own")) | (F.col("blocks") == 1))

        def choose(table: pa.Table) -> pa.Table:
            ids, size = table.column("set_id").to_numpy(), table.column("size").to_numpy()
            raw = [np.frombuffer(v.as_buffer(), np.uint64)
                   for v in table.column("bits").combine_chunks()]
            width = min(map(len, raw))
            matrix = np.stack([_folded(x, width) for x in raw])
            edges = (crossing_edges(matrix, size, table.column("root").to_numpy(), percent)
                     if all_pairs else spanning_edges(matrix, size, percent))
            a, b = np.array(edges, np.int64).reshape(-1, 2).T
            return pa.table({"a": np.minimum(ids[a], ids[b]), "b": np.maximum(ids[a], ids[b])})

        rows = crowds.join(sketches, "set_id")
        if roots is not None:
            rows = rows.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
        rows = (rows.withColumn("blocks", blocks)
                .withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
                .withColumn("other", F.explode(others))
                .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
        return rows.groupBy("key", "low", "high").applyInArrow(choose, "a bigint, b bigint").distinct()

    def run(self) -> DataFrame:
        """(doc_id, n_shingles, component_id) of every document."""
        members = self.stored(self.members(), "members")
        met = self.stored(self.meetings(), "met")
        direct = self.stored(met.where("key is null").select("a", "b").distinct(), "direct")
        crowds = met.where("key is not null").select("key", F.col("a").alias("set_id"))
        crowds = self.stored(
            crowds.join(crowds.groupBy("key").agg(F.count("*").alias("n")), "key"), "crowds")
        ends = direct.select(F.explode(F.array("a", "b")).alias("set_id"))
        sketches = self.stored(self.sets_of(ends.union(crowds.select("set_id")), sketched=True),
                               "sketches")
        direct = self.possible(direct, sketches)
        nearest = self.stored(self.crowd_pairs(crowds, sketches), "nearest")
        checked = self.verify(direct.union(nearest).distinct(), "checked")
        links = checked.where("linked").select("a", "b")
        roots = connected(links, f"{self.folder}/first")
        # Trees with an edge that is no link may hide others between what is still apart.
        doubtful = nearest.join(checked.where("not linked"), ["a", "b"], "left_semi")
        ends = doubtful.select(F.col("a").alias("set_id")).union(doubtful.select("b")).distinct()
        again = crowds.join(crowds.join(ends, "set_id", "left_semi").select("key").distinct(), "key",
                            "left_semi")
        rest = self.crowd_pairs(again, sketches, roots.withColumnsRenamed({"node": "set_id"}))
        rest = rest.join(checked, ["a", "b"], "left_anti")
        more = self.verify(rest, "rest").where("linked").select("a", "b")
        roots = connected(links.union(more), f"{self.folder}/second")

        found = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
        group = F.coalesce("root", "set_id")
        least = (found.where("n_shingles > 0").groupBy(group.alias("group"))
                 .agg(F.min("doc_id").alias("least")))
        return (found.withColumn("group", group).join(least, "group", "left")
                .select("doc_id", "n_shingles",
                        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
                        .alias("component_id")))


def _with_end(batches: Iterator) -> Iterator:
    """The batches, then None."""
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their word shingles.

    Texts are lower-cased in A-Z.  Two documents link if their sets of
    ``words``-word shingles have a similarity of ``percent`` per cent or more; a
    text with fewer words has its whole sequence as its one shingle.  Returns
    doc_id, n_shingles and component_id, the smallest doc_id reachable by links.
    Null and empty texts have no shingles and link with nothing.  Repeated
    rows come back once each, an empty table gives an empty result, and other
    columns are ignored.
    """
    return SketchJoin(docs, words, percent).run()
