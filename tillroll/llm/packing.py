"""Packing documents into sequences of a fixed number of tokens.

Only the lengths of the pieces matter for a packing, and there are no more
different lengths than a sequence has tokens.  The driver therefore packs a
table of counts per length: for the longest piece left it looks for one, two or
three available lengths that fill the gap exactly, and uses such a combination
as often as the counts allow; where none exists it takes the longest piece that
fits and goes on with the smaller gap.  The result is a list of patterns with
multiplicities, bounded by the number of lengths and not of documents.  Each
piece finds its place by its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from .textbytes import slices
from .token_ids import PieceEncoder

# The encoder of this Python worker, kept between tasks: (tokenizer file, encoder).
_encoder: list = []


def encoder_of(tokenizer_json: str) -> PieceEncoder:
    if not _encoder or _encoder[0] != tokenizer_json:
        _encoder[:] = [tokenizer_json, PieceEncoder(tokenizer_json)]
    return _encoder[1]


def _cut(ids: np.ndarray, room: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of a document: full ones after a first that may be shorter."""
    head = len(ids) % room or min(room, len(ids))
    return [(0, head), *((k, k + room) for k in range(head, len(ids), room))]


def token_pieces(docs: DataFrame, tokenizer_json: str, room: int, end_id: int = 0) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length and checksum of the ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids, at = encoder.encode(part.column("text"))
                rows = []
                for k, doc_id in enumerate(part.column("doc_id").to_pylist()):
                    own = np.append(ids[at[k]:at[k + 1]], np.uint32(end_id)).astype("<u4")
                    rows += [(doc_id, n, a, b - a, zlib.crc32(own[a:b].tobytes()))
                             for n, (a, b) in enumerate(_cut(own, room))]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in
                     zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        pieces, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


class Gaps:
    """Counts of unused pieces per length, searched for combinations that fill a gap exactly."""

    def __init__(self, counts: dict[int, int], room: int):
        self.count = np.zeros(room + 1, np.int64)
        for length, n in counts.items():
            self.count[length] = n

    def pair(self, gap: int) -> tuple[int, ...]:
        """Two lengths with this sum, as unequal as possible."""
        low = self.count[1:gap // 2 + 1]
        high = self.count[gap - 1:gap - len(low) - 1:-1] if len(low) else low
        both = (low > 0) & (high > 0)
        if gap % 2 == 0 and len(both):
            both[-1] = low[-1] > 1
        k = int(np.argmax(both)) if len(both) else 0
        return (gap - k - 1, k + 1) if len(both) and both[k] else ()

    def pair_sums(self) -> int:
        """Bit s is set if two available lengths have the sum s (or one length twice)."""
        there = np.flatnonzero(self.count).tolist()
        bits, sums = sum(1 << k for k in there), 0
        for k in there:
            sums |= bits << k
        return sums

    def exact(self, gap: int) -> tuple[int, ...]:
        """One, two or three available lengths with this sum, or nothing."""
        if self.count[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        sums = self.pair_sums()
        for first in np.flatnonzero(self.count[:gap])[::-1].tolist():
            if sums >> (gap - first) & 1:
                self.count[first] -= 1
                found = self.pair(gap - first)
                self.count[first] += 1
                if found:
                    return (first, *found)
        return ()

    def fill(self, gap: int) -> tuple[int, ...]:
        """Lengths for a gap: an exact combination, else the longest that fits and so on."""
        if not gap:
            return ()
        if found := self.exact(gap):
            return found
        fits = np.flatnonzero(self.count[:gap])
        if not len(fits):
            return ()
        first = int(fits[-1])
        self.count[first] -= 1
        rest = self.fill(gap - first)
        self.count[first] += 1
        return (first, *rest)


def pack_lengths(counts: dict[int, int], room: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with at most ``room`` in total, and how many sequences use each."""
    gaps, patterns = Gaps(counts, room), []
    for length in range(room, 0, -1):
        while gaps.count[length]:
            gaps.count[length] -= 1
            pattern = (length, *gaps.fill(room - length))
            gaps.count[length] += 1
            lengths, times = np.unique(pattern, return_counts=True)
            uses = int((gaps.count[lengths] // times).min())
            gaps.count[lengths] -= uses * times
            patterns.append((pattern, uses))
    return patterns


def pack_documents(docs: DataFrame, tokenizer_json: str, room: int = 2048,
                   end_id: int = 0) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of ``room`` tokens.

    Documents longer than a sequence are cut into full pieces after a first
    one that may be shorter.  Returns a row per piece: doc_id, piece, start
    (tokens of its document before it), length, ids_crc32 (of its ids as
    little-endian 32-bit integers), sequence_id and offset in the sequence.
    A null or empty text is one piece that holds only ``end_id``.  Repeated
    rows are packed each for itself.  Columns other than doc_id and text are
    ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "packing") + "/pieces"
    (token_pieces(docs, tokenizer_json, room, end_id)
     .withColumn("part", F.spark_partition_id())
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    pieces = spark.read.parquet(path)

    # Number the pieces of each length: within each written part, after those of earlier parts.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    earlier = (Window.partitionBy("length").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("length", "part",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("row")
    numbered = (pieces.withColumn("number", F.row_number().over(inside) - 1)
                .join(before, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("before")))

    # Each slot of a pattern takes a run of numbers of its length.
    slots, taken, sequence = [], dict.fromkeys(totals, 0), 0
    for pattern, uses in pack_lengths(totals, room):
        offset = 0
        for length in pattern:
            slots.append((length, taken[length], sequence, offset))
            taken[length] += uses
            offset += length
        sequence += uses
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(table)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = shared.value.T
        starts = np.array(list(zip(length, first)), [("length", "i8"), ("first", "i8")])
        for batch in batches:
            own = np.empty(batch.num_rows, starts.dtype)
            own["length"] = batch.column("length").to_numpy()
            own["first"] = batch.column("number").to_numpy()
            slot = np.searchsorted(starts, own, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence[slot] + own["first"] - first[slot]),
                 pa.array(offset[slot])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
               "sequence_id bigint, offset bigint")
