"""A byte-level BPE tokenizer compiled to a deterministic transducer that counts tokens.

Reading a piece byte by byte, the tokens of every prefix are known: a prefix is
the encoding of a shorter prefix followed by one last token, and a token may
follow another exactly if the two together encode to themselves.  What later
bytes can still change is therefore bounded: only places from which the text
read so far is the beginning of some token matter, with the last token before
each and how many tokens fewer it stood at.  That tuple is the state.  Each
transition (state, byte) carries the next state and the change in the number of
tokens.

States are made when a text first needs them and kept in a hash table that
numpy reads for all pieces of a slice at once.  A piece longer than ``CHUNK``
bytes is cut into chunks.  Every chunk has a map from entry states to exit state
and token count; the maps of all chunks are extended side by side, and a parallel
prefix scan composes them, doubling the composed stretch with every step.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .pretokens import Pieces

CHUNK = 256
# A full table is emptied and filled again as needed, which bounds its memory.
MAX_TRANSITIONS = 3_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that byte-level BPE files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Tokens of a byte-level BPE file: their bytes, merge order and special strings."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, to_byte = spec["model"], byte_characters()
        if model["type"] != "BPE":
            raise ValueError("only byte-level BPE tokenizers can be compiled")
        self.special = tuple(t["content"].encode() for t in spec.get("added_tokens", []))
        as_bytes = lambda text: bytes(to_byte[c] for c in text)
        self.rank: dict[tuple[bytes, bytes], int] = {}
        for k, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[as_bytes(left), as_bytes(right)] = k
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.rank}
        self.beginnings = {t[:k] for t in self.tokens for k in range(len(t) + 1)}

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """Apply the merges to a list of adjacent parts, earliest merge first."""
        while len(parts) > 1:
            ranks = [self.rank.get(pair, 1 << 60) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == 1 << 60:
                break
            k = ranks.index(best)
            parts = parts[:k] + [parts[k] + parts[k + 1]] + parts[k + 2:]
        return parts


class Transducer:
    """Counts the tokens of texts; compiled from the contents of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self.vocabulary = Vocabulary(tokenizer_json)
        merge = self.vocabulary.merge
        self.stable = lru_cache(1 << 20)(lambda t: merge([bytes([b]) for b in t]) == [t])
        self.follows = lru_cache(1 << 20)(
            lambda a, b: merge([bytes([x]) for x in a + b]) == [a, b])
        self.reset()

    def reset(self) -> None:
        # A state: the longest open beginning, and (bytes since, last token, tokens fewer)
        # for every place from which the text is the beginning of a token.
        start = (b"", ((0, None, 0),))
        self.number = {start: 0}
        self.states = [start]
        self.size = 0
        self.keys = np.zeros(1 << 16, np.uint64)  # state * 256 + byte + 1; 0 is free
        self.to = np.zeros(1 << 16, np.int32)
        self.gain = np.zeros(1 << 16, np.int16)

    def derive(self, state: int, byte: int) -> tuple[int, int]:
        """Next state and change in the token count for one byte, from the vocabulary."""
        text, places = self.states[state]
        text += bytes([byte])
        for since, last, fewer in places:
            token = text[len(text) - since - 1:]
            if token in self.vocabulary.tokens and (
                    self.follows(last, token) if last is not None else self.stable(token)):
                break
        else:
            raise AssertionError("a single byte is always a token")
        gain = 1 - fewer
        open_places = [(since + 1, before, less + gain) for since, before, less in places
                       if text[len(text) - since - 1:] in self.vocabulary.beginnings]
        longest = max((since for since, _, _ in open_places), default=0)
        after = (text[len(text) - longest:], (*open_places, (0, token, 0)))
        found = self.number.setdefault(after, len(self.states))
        if found == len(self.states):
            self.states.append(after)
        return found, gain

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Table slot of each key, or of the free slot where it belongs."""
        mask = np.uint64(len(self.keys) - 1)
        shift = np.uint64(64 - int(len(self.keys) - 1).bit_length())
        slot = (keys * np.uint64(0x9E3779B97F4A7C15)) >> shift
        held = self.keys[slot]
        wrong = np.flatnonzero((held != keys) & (held != 0))
        while len(wrong):
            slot[wrong] = (slot[wrong] + np.uint64(1)) & mask
            held = self.keys[slot[wrong]]
            wrong = wrong[(held != keys[wrong]) & (held != 0)]
        return slot

    def add(self, keys: np.ndarray) -> None:
        """Derive missing transitions and put them into the table."""
        made = [self.derive(int(key - 1) >> 8, int(key - 1) & 255) for key in keys.tolist()]
        if (self.size + len(keys)) * 2 > len(self.keys):
            held = self.keys != 0
            old = self.keys[held], self.to[held], self.gain[held]
            size = len(self.keys)
            while (self.size + len(keys)) * 2 > size:
                size *= 2
            self.keys, self.to, self.gain = (np.zeros(size, x.dtype) for x in
                                             (self.keys, self.to, self.gain))
            self._insert(*old)
        self._insert(keys, np.array([x[0] for x in made], np.int32),
                     np.array([x[1] for x in made], np.int16))
        self.size += len(keys)

    def _insert(self, keys: np.ndarray, to: np.ndarray, gain: np.ndarray) -> None:
        left = np.arange(len(keys))
        while len(left):
            slot = self.slots(keys[left])
            self.keys[slot] = keys[left]  # of keys that meet in a slot, one stays
            won = self.keys[slot] == keys[left]
            self.to[slot[won]], self.gain[slot[won]] = to[left[won]], gain[left[won]]
            left = left[~won]

    def run(self, data: np.ndarray, start: np.ndarray, end: np.ndarray,
            entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read all spans side by side; their exit states and changes in the token count."""
        order = np.argsort(start - end, kind="stable")  # longest first: active spans stay a prefix
        at, length = start[order], (end - start)[order]
        state, count = entry[order].astype(np.int64), np.zeros(len(order), np.int64)
        active = np.searchsorted(-length, -np.arange(1, (length[0] if len(length) else 0) + 1),
                                 "right")
        for step, n in enumerate(active.tolist()):
            keys = ((state[:n] << 8) + data[at[:n] + step] + 1).astype(np.uint64)
            slot = self.slots(keys)
            missing = self.keys[slot] == 0
            if missing.any():
                self.add(np.unique(keys[missing]))
                slot = self.slots(keys)
            state[:n] = self.to[slot]
            count[:n] += self.gain[slot]
        out_state, out_count = np.empty_like(state), np.empty_like(count)
        out_state[order], out_count[order] = state, count
        return out_state, out_count

    def count_spans(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each piece ``data[start:end]``."""
        if self.size > MAX_TRANSITIONS:
            self.reset()
        chunks = np.maximum(-(-(end - start) // CHUNK), 1)
        if not len(start) or chunks.max() == 1:
            return self.run(data, start, end, np.zeros(len(start), np.int64))[1]
        piece = np.repeat(np.arange(len(start)), chunks)
        place = np.arange(len(piece)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        begin = start[piece] + place * CHUNK
        stop = np.minimum(begin + CHUNK, end[piece])
        is_last = np.append(place[1:] == 0, True)
        # A node is a chunk with an entry state; its number holds both. At first every chunk
        # is read from the initial state, then from the exits that this gives.
        node, leaves, gain = (np.zeros(0, np.int64) for _ in range(3))
        todo, waves = np.arange(len(piece)) << 32, 0
        while len(todo):
            chunk = todo >> 32
            found = self.run(data, begin[chunk], stop[chunk], todo & 0xFFFFFFFF)
            node = np.concatenate([node, todo])
            order = np.argsort(node)
            node = node[order]
            leaves, gain = (np.concatenate([old, new])[order]
                            for old, new in zip((leaves, gain), found))
            chunk, here = node >> 32, np.arange(len(node))
            after = (chunk + 1 << 32) | leaves
            jump = np.minimum(np.searchsorted(node, after), len(node) - 1)
            missing = (node[jump] != after) & ~is_last[chunk]
            jump = np.where(missing | is_last[chunk], here, jump)
            # Prefix scan: each step composes the map of a stretch with that of the next one.
            total = np.where(jump == here, 0, gain)
            for _ in range(int(chunks.max()).bit_length()):
                total, jump = total + total[jump], jump[jump]
            first = np.searchsorted(node, np.flatnonzero(place == 0) << 32)
            waves += 1
            ends = here if waves == 1 else jump[first]
            todo = np.unique(after[ends[missing[ends]]])
        return total[first] + gain[jump[first]]

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text of a column; null counts as empty."""
        pieces = Pieces(column, self.vocabulary.special)
        counts = np.ones(len(pieces.start), np.int64)
        plain = pieces.is_special == 0
        counts[plain] = self.count_spans(pieces.data, pieces.start[plain], pieces.end[plain])
        total = np.concatenate([[0], np.cumsum(counts)])
        return total[pieces.first[1:]] - total[pieces.first[:-1]]
