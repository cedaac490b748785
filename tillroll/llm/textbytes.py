"""Whole-column text kernels: words and hashes of many texts at once.

Python tasks that look at every word of every text work on the UTF-8 bytes of
an Arrow column instead of Python strings.  The functions here find the words
of all texts of a slice in a few numpy passes and give each a 64-bit hash.
A word is a run of bytes other than the space and the five ASCII line and tab
characters, so multi-byte characters always belong to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True

# Byte map that lower-cases A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Texts are handled in slices of about this many bytes, which bounds the size
# of the temporary arrays whatever the batch size of the session is.
SLICE_BYTES = 2_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_factors = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN) | np.uint64(1)


def position_factors(n: int) -> np.ndarray:
    """One fixed odd multiplier for each position below ``n`` of a hashed string."""
    global _factors
    if len(_factors) < n:
        size = 1 << int(n - 1).bit_length()
        _factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _GOLDEN) | np.uint64(1)
    return _factors


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the byte offset of every row; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text (one row at least)."""
    _, at = column_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def run_bounds(member: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values, also broken at the positions ``cuts``."""
    if not len(member):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = member.copy()
    first[1:] &= ~member[:-1]
    cuts = cuts[cuts < len(member)]
    first[cuts] = member[cuts]
    last = member.copy()
    last[:-1] &= ~member[1:]
    before = cuts[cuts > 0] - 1
    last[before] = member[before]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans ``data[start:end]``, which are not empty and in order."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum()), dtype=np.int64) - np.repeat(first, length)
    factors = position_factors(int(length.max()))
    if len(place) == len(data):
        value = data.astype(np.uint64)
    else:
        value = data[place + np.repeat(start, length)].astype(np.uint64)
    value += np.uint64(1)
    value *= factors[place]
    return mix(np.add.reduceat(value, first) + length.astype(np.uint64) * _GOLDEN)


class Words:
    """The words of a slice of texts: byte spans, hashes, and the words of each row."""

    def __init__(self, column: pa.Array, lower: bool = True):
        data, self.at = column_bytes(column)
        self.data = LOWER[data] if lower else data
        self.start, self.end = run_bounds(~IS_SPACE[self.data], self.at[:-1])
        # Words of row i are those with index first[i] to first[i + 1].
        self.first = np.searchsorted(self.start, self.at)
        self.count = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.start, self.end)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words that start at each word (the last ``n - 1`` have none)."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    factors = position_factors(n)
    total = words[:len(words) - n + 1] * factors[0]
    for k in range(1, n):
        total = total + words[k:len(words) - n + 1 + k] * factors[k]
    return mix(total)


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingles of every row: sorted hashes row by row, and row offsets.

    A row with fewer than ``n`` words has its whole word sequence as its one
    shingle; a row without words has none.
    """
    hashes = words.hashes()
    whole = sequence_hashes(hashes, n)
    rows = len(words.count)
    counts = np.where(words.count >= n, words.count - n + 1, 0)
    row = np.repeat(np.arange(rows), counts)
    begin = np.repeat(words.first[:-1] - (np.cumsum(counts) - counts), counts)
    value = whole[np.arange(len(row)) + begin]
    short = np.flatnonzero((words.count > 0) & (words.count < n))
    if len(short):
        # Shorter sequences get factors of their own length, so they never equal a full shingle.
        extra = np.array([mix(np.add.reduce(
            hashes[words.first[i]:words.first[i + 1]]
            * position_factors(n)[:words.count[i]], keepdims=True)
            + np.uint64(words.count[i]))[0] for i in short], np.uint64)
        row, value = np.concatenate([row, short]), np.concatenate([value, extra])
    order = np.argsort(value)
    order = order[np.argsort(row[order], kind="stable")]
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    row, value = row[new], value[new]
    return value, np.searchsorted(row, np.arange(rows + 1))
