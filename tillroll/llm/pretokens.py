"""Splitting texts into the pieces that a byte-level BPE tokenizer merges within.

Byte-level BPE first cuts a text by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

and then merges bytes inside each piece.  Whether a piece starts at a character
depends only on the character and a few neighbours, so all cuts of a whole
slice of texts are found at once from arrays of character classes.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from .textbytes import column_bytes

LETTER, NUMBER, OTHER, SPACE, BLANK = 1, 2, 3, 4, 5
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@cache
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, other, the space, other white space.

    The tokenizer library itself is asked, since versions of Unicode differ in
    the classes of some characters.  It cuts texts of all code points into runs
    of one class; how the first character of a run attaches to a letter, a
    number or a sign tells which.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
    table, block = np.full(sys.maxunicode + 1, BLANK, np.uint8), 1 << 16
    for low in range(0, len(table), block):  # the library takes hundreds of bytes a character
        # Surrogates cannot occur in a text, and the space belongs to what follows it; a
        # placeholder keeps positions equal to code points.
        every = "".join(chr(c) if c != 32 and not 0xD800 <= c < 0xE000 else "!"
                        for c in range(low, low + block))
        for _, (start, end) in cut(every):
            for sign, kind in (("a", LETTER), ("1", NUMBER), ("!", OTHER)):
                if len(cut(sign + every[start])) == 1:
                    table[low + start:low + end] = kind
    table[32] = SPACE
    return table


class Pieces:
    """The pieces of a column of texts as byte spans, in order, with the pieces of each row.

    ``special`` strings are pieces of their own (marked in ``is_special`` with
    their index plus one), and the text on either side of them is cut as if it
    stood alone.
    """

    def __init__(self, column: pa.Array, special: tuple[bytes, ...] = ()):
        self.data, self.at = column_bytes(column)
        raw = self.data.tobytes()
        chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        byte = np.flatnonzero((self.data & 0xC0) != 0x80)  # where each character begins
        n = len(chars)
        marks = [(found.start(), found.end(), k + 1) for k, word in enumerate(special)
                 for found in regex.finditer(regex.escape(word), raw)]
        marks = [(a, b, k) for a, b, k in marks  # a match across two rows is none
                 if np.searchsorted(self.at, a, "right") == np.searchsorted(self.at, b, "left")]
        edges = np.unique(np.concatenate(
            [self.at, np.array([x for a, b, _ in marks for x in (a, b)], np.int64)]))
        edges = np.searchsorted(byte, edges[edges < len(self.data)])

        kind = character_classes()[chars]
        before = np.zeros(n, np.uint8)
        before[1:] = kind[:-1]
        before[edges] = 0
        after = np.zeros(n, np.uint8)
        after[:-1] = kind[1:]
        after[edges[edges > 0] - 1] = 0
        blank, was_blank = kind >= SPACE, before >= SPACE
        start = np.where(blank, ~was_blank | ((after > 0) & (after < SPACE)),
                         np.where(was_blank, before != SPACE, kind != before))
        start[edges] = True
        self._contractions(chars, start, edges)
        for a, b, _ in marks:
            start[np.searchsorted(byte, a) + 1:np.searchsorted(byte, b)] = False

        self.start = byte[np.flatnonzero(start)]
        self.end = np.append(self.start[1:], len(self.data))[:len(self.start)]
        self.first = np.searchsorted(self.start, self.at)
        self.is_special = np.zeros(len(self.start), np.uint8)
        for a, _, k in marks:
            self.is_special[np.searchsorted(self.start, a)] = k

    @staticmethod
    def _contractions(chars: np.ndarray, start: np.ndarray, edges: np.ndarray) -> None:
        quote = np.flatnonzero((chars == ord("'")) & start)
        edge = np.zeros(len(chars) + 1, bool)
        edge[edges] = True
        edge[-1] = True
        for word in CONTRACTIONS:
            at = quote[quote + len(word) < len(chars)]
            for k, letter in enumerate(word, 1):
                at = at[(chars[at + k] == ord(letter)) & ~edge[at + k]]
            for k in range(1, len(word) + 1):
                start[at + k] = False
            after = at + len(word) + 1
            start[after[after < len(chars)]] = True
