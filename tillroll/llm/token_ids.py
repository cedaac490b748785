"""Token ids of whole texts, encoding every distinct piece only once per worker.

Texts repeat the same words over and over.  The texts of a slice are cut into
the pieces within which the tokenizer merges, the pieces are looked up by hash
among those already encoded, and only new ones go to the ``tokenizers``
library.  The ids of all texts are then gathered from that table.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from .pretokens import Pieces
from .textbytes import hash_spans
from .transducer import Vocabulary

# The table of encoded pieces is emptied beyond this many, which bounds its memory.
MAX_PIECES = 2_000_000


class PieceEncoder:
    """Encodes columns of texts with a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks are the parallelism
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = Vocabulary(tokenizer_json).special
        self.reset()

    def reset(self) -> None:
        self.known = np.zeros(0, np.uint64)       # sorted hashes of encoded pieces
        self.number = np.zeros(0, np.int64)       # of each, its place in the arrays below
        self.offset = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        coded = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        at = len(self.offset) - 1
        self.ids = np.concatenate([self.ids, np.array([i for c in coded for i in c], np.uint32)])
        self.offset = np.concatenate([self.offset, self.offset[-1] + np.cumsum(sizes)])
        where = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, where, hashes)
        self.number = np.insert(self.number, where, at + np.arange(len(hashes)))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offset of each text; null is empty."""
        pieces = Pieces(column, self.special)
        if len(self.known) > MAX_PIECES:
            self.reset()
        hashes = hash_spans(pieces.data, pieces.start, pieces.end)
        distinct, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known):
            place = np.minimum(np.searchsorted(self.known, distinct), len(self.known) - 1)
            new = np.flatnonzero(self.known[place] != distinct)
        else:
            new = np.arange(len(distinct))
        if len(new):
            raw = pieces.data.tobytes()
            self._learn(distinct[new], [raw[pieces.start[k]:pieces.end[k]].decode()
                                        for k in first[new].tolist()])
        number = self.number[np.searchsorted(self.known, distinct)][of]
        begin, size = self.offset[number], np.diff(self.offset)[number]
        done = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(done[-1]) + np.repeat(begin - done[:-1], size)]
        return ids, done[pieces.first]
