"""Mixing overlapping sources to target weights.

Documents may belong to several sources.  They are first summed up by
membership pattern (the set of sources that share them).  A minimum-cost flow
then routes the words of each pattern to the quotas of its sources; reading a
pattern once is free and every further pass costs more than the one before, so
repetition is spread as evenly as the quotas allow.  What the flow asks of a
pattern is met by whole passes over it and, for the rest, by documents drawn in
a seeded order.

Only sums come to the driver: one row per pattern, and, while the seeded draw
narrows down the place where the quota is reached, 256 ranges per pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .flows import FlowNetwork

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 56
STEP_BITS = 8
# A range of the seeded order with so few documents is settled document by document.
SETTLED = 200


def word_count(text) -> F.Column:
    """Number of words of a text; 0 for null."""
    parts = F.split(text, r"[\x20\x09-\x0D]+")
    outer = (text.rlike(r"\A[\x20\x09-\x0D]").cast("int")
             + text.rlike(r"[\x20\x09-\x0D]\z").cast("int"))
    count = F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.size(parts) - outer).otherwise(0)
    return F.coalesce(count, F.lit(0)).cast("bigint")


def share_out(total: float, weights: dict, sizes: dict, most: int) -> dict:
    """Split ``total`` by weight, none above ``most`` times its size, the excess reshared."""
    targets, open_keys = {}, [k for k in weights if weights[k] > 0]
    targets.update({k: 0.0 for k in weights if weights[k] <= 0})
    while open_keys:
        left = total - sum(targets.values())
        unit = left / sum(weights[k] for k in open_keys)
        full = [k for k in open_keys if weights[k] * unit > most * sizes[k]]
        if not full:
            targets.update({k: weights[k] * unit for k in open_keys})
            break
        targets.update({k: float(most * sizes[k]) for k in full})
        open_keys = [k for k in open_keys if k not in full]
    return targets


def source_order(source: str | None) -> tuple:
    """Sources by code point, null last."""
    return source is None, source or ""


@dataclass
class Mix:
    """A solved mix: targets of the sources and, per pattern, what its documents give."""

    targets: dict
    source_sizes: dict
    passes: dict  # pattern -> whole passes over all of its documents
    below: dict   # pattern -> documents under this place in the seeded order are read once more
    single: dict  # pattern -> further places read once more


def _order(seed: int) -> F.Column:
    """Place of a document in the seeded order: ``HASH_BITS`` bits of a hash of its id."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 64 - HASH_BITS)


def route(sizes: dict, targets: dict, most: int) -> dict:
    """Words to take from each pattern so that sources come nearest to their targets."""
    patterns, sources = list(sizes), list(targets)
    net = FlowNetwork(len(patterns) + len(sources) + 2)
    begin, end = len(patterns) + len(sources), len(patterns) + len(sources) + 1
    inward = {}
    for k, pattern in enumerate(patterns):
        inward[pattern] = [net.edge(begin, k, sizes[pattern], turn) for turn in range(most)]
        for source in pattern:
            net.edge(k, len(patterns) + sources.index(source), most * sizes[pattern])
    for k, source in enumerate(sources):
        net.edge(len(patterns) + k, end, round(targets[source]))
    net.solve(begin, end)
    return {pattern: sum(map(net.flow, edges)) for pattern, edges in inward.items()}


def settle(units: list[tuple[int, int]], need: int) -> list[int]:
    """Places taken from ``units`` (place, size) so that their sizes come near ``need``.

    Units are taken in order while they fit; then single units are added or
    exchanged as long as that brings the sum nearer.
    """
    chosen, left, gap = [], [], need
    for unit in sorted(units):
        fits = unit[1] <= gap
        (chosen if fits else left).append(unit)
        gap -= unit[1] * fits
    while left:
        moves = [(abs(gap - new[1]), (), new) for new in left]
        moves += [(abs(gap + old[1] - new[1]), old, new) for old in chosen for new in left]
        best, old, new = min(moves)
        if best >= abs(gap):
            break
        gap -= new[1] - (old[1] if old else 0)
        left.remove(new)
        chosen.append(new)
        if old:
            chosen.remove(old)
            left.append(old)
    return [place for place, _ in chosen]


def solve_mix(sized: DataFrame, weights, most: int = 3, share: float = 1.0,
              seed: int = 17) -> Mix:
    """Plan a mix of ``sized`` (doc_id, sources array, size).

    ``weights`` is a function from the ordered list of sources to their
    weights.  The mix holds ``share`` of all words; no document is read more
    than ``most`` times.
    """
    by_pattern = {tuple(r["sources"]): (r["size"], r["n"]) for r in
                  sized.groupBy("sources").agg(F.sum("size").alias("size"),
                                               F.count("*").alias("n")).collect()}
    sizes = {p: size for p, (size, _) in by_pattern.items()}
    sources = sorted({s for p in sizes for s in p}, key=source_order)
    source_sizes = {s: sum(size for p, size in sizes.items() if s in p) for s in sources}
    targets = share_out(share * sum(sizes.values()), dict(zip(sources, weights(sources))),
                        source_sizes, most)
    words = route(sizes, targets, most)
    passes = {p: words[p] // sizes[p] if sizes[p] else 0 for p in sizes}
    need = {p: words[p] - passes[p] * sizes[p] for p in sizes}

    # Narrow down, per pattern, the range of the seeded order in which the quota is reached.
    placed = sized.select("sources", "size", _order(seed).alias("place"))
    spark, known = sized.sparkSession, "sources array<string>, prefix bigint"
    prefix, count = {p: 0 for p in sizes if need[p]}, {p: n for p, (_, n) in by_pattern.items()}
    bits, single = HASH_BITS, {p: [] for p in sizes}
    below = {p: 0 for p in sizes}

    def inside(patterns: list) -> DataFrame:
        state = spark.createDataFrame([(list(p), prefix[p]) for p in patterns], known)
        same = (placed["sources"].eqNullSafe(state["sources"])
                & (F.shiftright(placed["place"], bits) == state["prefix"]))
        return placed.join(F.broadcast(state), same).select(placed["*"])

    while prefix:
        small = [p for p in prefix if count[p] <= SETTLED or not bits]
        if small:
            units: dict = {p: [] for p in small}
            for r in (inside(small).groupBy("sources", "place")
                      .agg(F.sum("size").alias("size")).collect()):
                units[tuple(r["sources"])].append((r["place"], r["size"]))
            for p in small:
                below[p] = prefix.pop(p) << bits
                single[p] = settle(units[p], need[p])
        if not prefix:
            break
        ranges: dict = {p: [] for p in prefix}
        step = F.shiftright("place", bits - STEP_BITS)
        for r in (inside(list(prefix)).groupBy("sources", step.alias("range"))
                  .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()):
            ranges[tuple(r["sources"])].append((r["range"], r["size"], r["n"]))
        bits -= STEP_BITS
        for p, found in ranges.items():
            for place, size, n in sorted(found):
                prefix[p], count[p] = place, n
                if size > need[p]:
                    break
                need[p] -= size
    return Mix(targets, source_sizes, passes, below, single)


def with_reads(docs: DataFrame, mix: Mix, sources: F.Column, seed: int = 17) -> DataFrame:
    """Add ``reads``: how often the mix reads each document.

    The plan has one row per membership pattern, so it is small next to the
    documents whatever their number, and is sent to them.
    """
    rows = [(list(p), mix.passes[p], mix.below[p], mix.single[p]) for p in mix.passes]
    plan = docs.sparkSession.createDataFrame(
        rows, "_pattern array<string>, _passes bigint, _below bigint, _single array<bigint>")
    place = _order(seed)
    more = (place < F.col("_below")) | F.array_contains("_single", place)
    return (docs.join(F.broadcast(plan), sources.eqNullSafe(F.col("_pattern")))
            .withColumn("reads", F.col("_passes") + more.cast("bigint"))
            .drop("_pattern", "_passes", "_below", "_single"))


def repeating_weights(cycle: tuple[float, ...] = (5, 2, 1)):
    """Weights that repeat along the ordered sources."""
    return lambda sources: [cycle[k % len(cycle)] for k in range(len(sources))]


def mix_report(docs: DataFrame, weights=None, most: int = 3, seed: int = 17) -> DataFrame:
    """Words that a mix of all documents takes from each (by ``source``).

    Returns doc_id, size (words), source_size, target (of its source) and
    taken (words read, repeats counted: 0 to ``most`` times the size).  A null
    text has size 0; a null source is a source of its own, ordered last.
    Repeated rows of one document are drawn together.  An empty table gives an
    empty result.  Columns other than doc_id, text and source are ignored.
    """
    path = new_work_dir(docs.sparkSession, "mix") + "/sizes"
    (docs.select("doc_id", F.array("source").alias("sources"),
                 word_count(F.col("text")).alias("size")).write.parquet(path))
    sized = docs.sparkSession.read.parquet(path)
    mix = solve_mix(sized, weights or repeating_weights(), most, seed=seed)
    spark = docs.sparkSession
    facts = spark.createDataFrame(
        [([s], int(mix.source_sizes[s]), float(mix.targets[s])) for s in mix.targets],
        "_of array<string>, source_size bigint, target double")
    read = with_reads(sized, mix, F.col("sources"), seed)
    return (read.join(F.broadcast(facts), read["sources"].eqNullSafe(facts["_of"]))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("reads")).alias("taken")))


def mix_documents(docs: DataFrame, weights=None, most: int = 3, seed: int = 17) -> DataFrame:
    """The documents of a mix: each as often as the mix reads it, with its own columns."""
    path = new_work_dir(docs.sparkSession, "mix") + "/sizes"
    (docs.select("doc_id", F.array("source").alias("sources"),
                 word_count(F.col("text")).alias("size")).write.parquet(path))
    mix = solve_mix(docs.sparkSession.read.parquet(path), weights or repeating_weights(), most,
                    seed=seed)
    read = with_reads(docs, mix, F.array("source"), seed)
    again = F.explode(F.sequence(F.lit(1), F.col("reads"))).alias("_turn")
    return read.where("reads > 0").select(*[read[c] for c in docs.columns], again).drop("_turn")
