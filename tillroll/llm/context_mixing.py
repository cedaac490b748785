"""Language-model scores from logistic mixing of hashed-context bit predictors.

Every word is spelled out in bits: its bytes and a closing space, each written
in a Huffman code of the corpus.  Several predictors guess the next bit, each
from counts kept under a hash of its own context: the last one, two, three or
five symbols, or all of the word so far.  Their guesses are added up in the
logistic domain with weights that a gate selects by how often the word so far
has been seen.  The weights are fitted to all words of the training texts.

Three such mixes are learned: for text seen before, for words seen before and
for new words.  Each is refined with the words that the document itself has
used so far, at several strengths.  Within a document all of these are weighted
by how well each has predicted it up to the current word, so scoring adapts to
the document.  The product of such predictions is the mean of the products of
all members, so it needs no pass over the words one by one.

The bits of a spelled word depend on the word alone.  Those counts are therefore
gathered from the distinct words of the corpus and their frequencies, and in
scoring every distinct word of a slice is spelled once.

What came before a word counts through continuations (``continuations.py``): at
certain places one more bit says whether the text goes on as it did elsewhere in
the corpus after the same two words.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .continuations import log_gains, stretches
from .textbytes import Words, hash_spans, slices

ORDERS = (1, 2, 3, 5, 0)  # symbols of context; 0 is the whole word so far
SLOT_BITS = 20
# The gate is the number of times that the word so far has been seen, in these steps.
SEEN_STEPS = (1, 4, 16, 64, 256)
GATES = len(SEEN_STEPS) + 1
HELD_BACK = ("nothing", "one", "all")
# Share of a prediction that comes from the words used so far in the document.
RECALL = (0.0, 0.05, 0.3, 0.9)
CLOSE = 32
END = b"\n"  # the token after the last word; no word contains it

# Words with at least this share of all tokens number 1 / share at most and are sent to every task.
FREQUENT_SHARE = 1 / 1_000_000
# Words whose scores a task remembers; beyond that it begins anew, which bounds its memory.
MOST_HELD = 800_000
# Words spelled at once.
SPELLED = 5_000
# Neighbouring counts that travel together when tasks add up their tables.
BLOCK = 4096
# Steps towards the best weights, each a pass over all words; the second gains below 1% of the cost.
FIT_STEPS = 1
STRIDE = 1.5  # below 2 every step lowers the cost
# Distinct words that a task gathers before it hands on their counts.
GATHERED = 250_000


def huffman(counts: np.ndarray) -> tuple[list[list[tuple[int, int]]], int]:
    """Path of (node, bit) for each byte in a Huffman tree of the counts, and the node count."""
    heap = [(int(n) + 1, k, k) for k, n in enumerate(counts)]
    heapq.heapify(heap)
    parent: dict[int, tuple[int, int]] = {}
    node = len(counts)
    while len(heap) > 1:
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left], parent[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node, node))
        node += 1
    paths = []
    for k in range(len(counts)):
        path, at = [], k
        while at in parent:
            path.append(parent[at])
            at = parent[at][0]
        paths.append([(n - len(counts), bit) for n, bit in reversed(path)])
    return paths, node - len(counts)


class Speller:
    """Spells words in bits with the context slot of every predictor."""

    def __init__(self, byte_counts: np.ndarray):
        paths, _ = huffman(byte_counts)
        self.length = np.array([len(p) for p in paths])
        self.first = np.cumsum(self.length) - self.length
        self.node = np.array([n for p in paths for n, _ in p], np.uint32)
        self.bit = np.array([b for p in paths for _, b in p], bool)

    def spell(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        """(word, bit, slots per predictor) for each bit of the words, in order."""
        size = end - start + 1
        first = np.cumsum(size) - size
        word = np.repeat(np.arange(len(start)), size)
        place = np.arange(len(word)) - first[word]
        closing = place == size[word] - 1
        symbol = np.where(closing, CLOSE, data[np.where(closing, 0, start[word] + place)]
                          if len(data) else CLOSE).astype(np.uint32)
        contexts = []
        for order in ORDERS:
            if order:
                total = np.full(len(symbol), order, np.uint32)
                for k in range(1, order + 1):
                    before = np.zeros(len(symbol), np.uint32)
                    before[k:] = symbol[:-k]
                    before[place < k] = 0
                    total = (total ^ before) * np.uint32(0x01000193)
            else:
                total = self._prefixes(symbol, place, first)
            contexts.append(total * np.uint32(0x9E3779B1))
        bits = self.length[symbol]
        of = np.repeat(np.arange(len(symbol)), bits)
        step = np.arange(len(of)) - np.repeat(np.cumsum(bits) - bits, bits)
        path = self.first[symbol[of]] + step
        node = (self.node[path] + np.uint32(1)) * np.uint32(0x85EBCA6B)
        slots = [(((c[of] ^ node) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - SLOT_BITS)).astype(np.intp)
                 for c in contexts]
        return word[of], self.bit[path], slots

    @staticmethod
    def _prefixes(symbol: np.ndarray, place: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Hash of everything before each symbol in its word."""
        salted = (symbol + np.uint32(1)) * ((place.astype(np.uint32) * np.uint32(2654435761))
                                            | np.uint32(1))
        salted ^= salted >> np.uint32(15)
        running = np.cumsum(salted, dtype=np.uint32) - salted  # modulo 2**32
        return running - np.repeat(running[first], np.diff(np.append(first, len(symbol))))


def stretch(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Guess of a predictor in the logistic domain from its counts of both bits."""
    return np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))


def bit_cost(total: np.ndarray) -> np.ndarray:
    """Negative natural log probability of bits for which ``total`` speaks."""
    return np.maximum(-total, 0) + np.log(1 + np.exp(-np.abs(total)))


def gate_of(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Gate from the counts of the predictor that knows the whole word so far."""
    seen = zeros + ones
    return sum((seen >= step).view(np.uint8) for step in SEEN_STEPS)


@dataclass
class ContextMixer:
    """Byte counts, guesses and gates of the slots, and the weights of the three mixes."""

    byte_counts: np.ndarray
    guesses: np.ndarray  # predictor x slot
    gates: np.ndarray    # slot of the last predictor
    weights: np.ndarray  # mix x gate x predictor

    def word_scores(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Natural log probability of each word under each mix."""
        if len(start) > SPELLED:  # in portions, which bounds the arrays of bits
            return np.concatenate([self.word_scores(data, start[k:k + SPELLED], end[k:k + SPELLED])
                                   for k in range(0, len(start), SPELLED)], 1)
        word, bit, slots = Speller(self.byte_counts).spell(data, start, end)
        gate = self.gates.take(slots[-1]).astype(np.intp)
        guess = [g.take(s) for g, s in zip(self.guesses, slots)]
        sign = np.where(bit, np.float32(1), np.float32(-1))
        scores = np.zeros((len(self.weights), len(start)))
        for k, weights in enumerate(self.weights):
            total = sum(w.take(gate) * g for w, g in zip(weights.T.copy(), guess))
            scores[k] = -np.bincount(word, bit_cost(total * sign), len(start))
        return scores


class WordScores:
    """Scores of the words that a task has met so far, so each is spelled only once."""

    def __init__(self, mixer: ContextMixer):
        self.mixer = mixer
        self.hashes = np.zeros(0, np.int64)  # sorted
        self.scores = np.zeros((len(mixer.weights), 0))

    def of(self, own: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Scores under each mix of the words with the sorted, distinct hashes ``own``."""
        if len(self.hashes) > MOST_HELD:
            self.__init__(self.mixer)
        place = np.searchsorted(self.hashes, own)
        new = np.ones(len(own), bool)
        inside = place < len(self.hashes)
        new[inside] = self.hashes[place[inside]] != own[inside]
        if new.any():
            found = self.mixer.word_scores(data, start[new], end[new])
            self.scores = np.insert(self.scores, place[new], found, 1)
            self.hashes = np.insert(self.hashes, place[new], own[new])
        return self.scores[:, np.searchsorted(self.hashes, own)]


def weight_sums(counts: np.ndarray, speller: Speller, weights: np.ndarray, data: np.ndarray,
                start: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Slope and curvature of the cost for each mix and gate over words that were seen ``n`` times.

    Each mix holds back another part of the counts that a word itself has
    brought in: nothing, one occurrence, or all of them.
    """
    size, small = len(ORDERS), np.float32(0.4)
    sums = np.zeros((len(HELD_BACK), GATES, size + size * size))
    word, bit, slots = speller.spell(data, start, end)
    own = n.astype(np.float32)[word]
    # Counts of the bit that came and of the other one; guesses here speak for the bit that came.
    came, other = zip(*[(c.take(at), c.take(at ^ 1)) for c, at in (
        (c, 2 * slot + bit) for c, slot in zip(counts, slots))])
    against = [np.log(o + small) for o in other]
    for mix, held in enumerate((np.float32(0), np.float32(1), own)):
        left = [np.maximum(c - held, 0) for c in came]
        guess = np.stack([np.log(c + small) - a for c, a in zip(left, against)])
        gate = gate_of(left[-1], other[-1])
        times = own if HELD_BACK[mix] != "all" else np.ones_like(own)  # a new word comes once
        for k in range(GATES):
            here = np.flatnonzero(gate == k)
            x, seen = guess.take(here, 1), times[here]
            total = weights[mix, k] @ x
            missed = 1 / (1 + np.exp(total))
            # The parabola with this curvature lies above the cost everywhere, so no step overshoots.
            bend = np.where(np.abs(total) < 0.01, np.float32(0.25),
                            (np.float32(0.5) - missed) / np.where(total == 0, 1, total))
            sums[mix, k, :size] = -(x @ (seen * missed))
            sums[mix, k, size:] = ((x * (seen * bend)) @ x.T).ravel()
    return sums


def learn_weights(vocabulary: DataFrame, counts: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    """Weights of the three mixes, fitted to every word of ``vocabulary`` as often as it was seen.

    In each step the tasks add up slopes and curvatures over their words, and
    only those few sums reach the driver.
    """
    size = len(ORDERS)
    weights = np.full((len(HELD_BACK), GATES, size), 1.5 / size, np.float32)
    shared = vocabulary.sparkSession.sparkContext.broadcast(counts)
    for _ in range(FIT_STEPS):
        def sums_of(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            speller, sums = Speller(byte_counts), 0
            for data, start, end, n in _portions(batches):
                sums = sums + weight_sums(shared.value, speller, weights, data, start, end, n)
            if np.ndim(sums):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["place", "value"])

        rows = (vocabulary.select("word", "n").mapInArrow(sums_of, "place bigint, value double")
                .groupBy("place").agg(F.sum("value").alias("value")).collect())
        if not rows:
            break
        sums = np.zeros(len(HELD_BACK) * GATES * (size + size * size))
        sums[[r["place"] for r in rows]] = [r["value"] for r in rows]
        sums = sums.reshape(len(HELD_BACK), GATES, -1)
        curvature = sums[..., size:].reshape(len(HELD_BACK), GATES, size, size) + np.eye(size)
        step = np.linalg.solve(curvature, sums[..., :size, None])[..., 0]
        weights = (weights - STRIDE * step).astype(np.float32)
    shared.destroy()
    return weights


def used_before(word: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word, the share of earlier words of its row that are the same word.

    ``word`` numbers the words of all rows; row i has those from ``first[i]``.
    """
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((word, row)) if len(word) else np.zeros(0, np.int64)
    new = np.ones(len(word), bool)
    new[1:] = (row[order][1:] != row[order][:-1]) | (word[order][1:] != word[order][:-1])
    begin = np.flatnonzero(new)
    earlier = np.empty(len(word), np.int64)
    earlier[order] = np.arange(len(word)) - np.repeat(begin, np.diff(np.append(begin, len(word))))
    return earlier / np.maximum(np.arange(len(word)) - first[row], 1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct tokens of many texts with their frequencies, summed before they are shuffled."""
    held: dict[bytes, int] = {}

    def hand_on() -> pa.RecordBatch:
        words = list(held)
        data = np.frombuffer(b"".join(words), np.uint8)
        end = np.cumsum([len(w) for w in words])
        hashes = hash_spans(data, np.append(0, end[:-1]), end).view(np.int64)
        batch = pa.RecordBatch.from_arrays(
            [pa.array(hashes), pa.array(words, pa.binary()),
             pa.array(list(held.values()), pa.int64())], ["hash", "word", "n"])
        held.clear()
        return batch

    for batch in batches:
        held[END] = held.get(END, 0) + batch.num_rows
        for part in slices(batch):
            words = Words(part.column("text"))
            _, first, count = np.unique(words.hashes(), return_index=True, return_counts=True)
            raw = words.data.tobytes()
            for a, b, n in zip(words.start[first].tolist(), words.end[first].tolist(),
                               count.tolist()):
                held[raw[a:b]] = held.get(raw[a:b], 0) + n
            if len(held) > GATHERED:
                yield hand_on()
    if held:
        yield hand_on()


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(256, np.int64)
    for batch in batches:
        words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
        data = np.frombuffer(b"".join(words), np.uint8)
        total += np.bincount(data, np.repeat(n, [len(w) for w in words]), 256).astype(np.int64)
        total[CLOSE] += n.sum()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(data, start, end, n) of the words in ``batches`` (word, n), ``SPELLED`` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SPELLED):
            part = batch.slice(at, SPELLED)
            words = part.column("word").to_pylist()
            end = np.cumsum([len(w) for w in words])
            yield (np.frombuffer(b"".join(words), np.uint8), np.append(0, end[:-1]), end,
                   part.column("n").to_numpy())


def _add_blocks(blocks: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(b, np.int64) for b in blocks.column("counts").to_pylist())
    return pa.table({"block": blocks.column("block")[:1], "counts": pa.array([total.tobytes()], pa.binary())})


def learn_mixer(vocabulary: DataFrame) -> ContextMixer:
    """Context mixer from ``vocabulary`` (hash, word, n): all words of the training texts.

    The counts of all words go into tables of fixed size, and the mixing
    weights are fitted to all words.
    """
    sums = (vocabulary.select("word", "n").mapInArrow(_byte_counts, "byte bigint, n bigint")
            .groupBy("byte").agg(F.sum("n").alias("n")).collect())
    byte_counts = np.zeros(256, np.int64)
    for r in sums:
        byte_counts[r["byte"]] = r["n"]

    def slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, counts = Speller(byte_counts), np.zeros((len(ORDERS), 2 << SLOT_BITS), np.int64)
        for data, start, end, n in _portions(batches):
            word, bit, slots = speller.spell(data, start, end)
            for k, slot in enumerate(slots):
                np.add.at(counts[k], 2 * slot + bit, n[word])
        blocks = counts.reshape(-1, BLOCK)
        for k in np.flatnonzero(blocks.any(1)).tolist():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), pa.array([blocks[k].tobytes()], pa.binary())], ["block", "counts"])

    # Every task hands on a whole table, so there are as many as run at once.
    few = vocabulary.select("word", "n").coalesce(vocabulary.sparkSession.sparkContext.defaultParallelism)
    blocks = (few.mapInArrow(slot_counts, "block int, counts binary")
              .groupBy("block").applyInArrow(_add_blocks, "block int, counts binary").toArrow())
    counts = np.zeros(((len(ORDERS) * 2 << SLOT_BITS) // BLOCK, BLOCK), np.float32)
    for k, block in zip(blocks.column("block").to_pylist(), blocks.column("counts")):
        counts[k] = np.frombuffer(block.as_buffer(), np.int64)
    counts = counts.reshape(len(ORDERS), 2 << SLOT_BITS)
    zeros, ones = counts[:, ::2], counts[:, 1::2]
    return ContextMixer(byte_counts, stretch(zeros, ones), gate_of(zeros[-1], ones[-1]),
                        learn_weights(vocabulary, counts, byte_counts))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every text under the mixed model and under word frequencies.

    ``learn`` (a condition on doc_id) selects the documents that both are
    learned from; all of them count, for the counts and for the mixing weights.
    What a document itself brought into the continuations does not count in its
    own score.  Texts are lower-cased in A-Z and read as words and one end token.
    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (word frequencies with 0.1 added), score (the mixed model) and
    bits_per_byte (of the mixed model).  A null or empty text
    is just the end token.  Repeated rows are scored each for itself, an empty
    table gives an empty result, and other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "mixing")
    (docs.where(learn).select("text")
     .mapInArrow(_word_counts, "hash bigint, word binary, n bigint")
     .groupBy("hash", "word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words"))
    vocabulary = spark.read.parquet(f"{folder}/words")
    facts = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    total, floor = facts["n"], facts["n"] + 0.1 * (facts["v"] + 1)
    frequent = (vocabulary.where(F.col("n") >= FREQUENT_SHARE * total).select("hash", "n")
                .orderBy("hash").toArrow())
    known = frequent.column("hash").to_numpy(), frequent.column("n").to_numpy()
    shared = spark.sparkContext.broadcast((learn_mixer(vocabulary), known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, (hashes, counts) = shared.value
        known_scores = WordScores(mixer)
        end_data = np.frombuffer(END, np.uint8)
        end_hash = hash_spans(end_data, np.array([0]), np.array([1])).view(np.int64)
        end_score = mixer.word_scores(end_data, np.array([0]), np.array([1]))
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"))
                own, first, of = np.unique(np.append(words.hashes().view(np.int64), end_hash),
                                           return_index=True, return_inverse=True)
                last = of[-1]
                is_word = np.flatnonzero(np.arange(len(own)) != last)
                scores = np.repeat(end_score, len(own), 1)
                scores[:, is_word] = known_scores.of(own[is_word], words.data,
                                                     words.start[first[is_word]],
                                                     words.end[first[is_word]])
                place = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
                there = hashes[place] == own if len(hashes) else np.zeros(len(own), bool)
                count = np.where(there, counts[place] if len(counts) else 0, 0)
                base = np.where(there, np.log10((count + 0.1) / floor), 0.0)
                rows = words.first
                sums = lambda values: np.diff(np.concatenate([[0.0], np.cumsum(values[of[:-1]])])[rows])
                of_word = of[:-1]
                recalled = used_before(of_word, words.first)
                start, end, context, stretch_hash = stretches(own[of_word].view(np.uint64), rows)
                row = np.searchsorted(rows, start, "right") - 1
                mixes, before, after = [], [], []
                for s in scores:
                    alone, chance = s[of_word], np.exp(s)[of_word]
                    for share in RECALL:
                        told = np.log((1 - share) * chance + share * recalled + 1e-300) if share else alone
                        sofar = np.concatenate([[0.0], np.cumsum(told)])
                        mixes.append(np.diff(sofar[rows]) + s[last] + np.log1p(-share))
                        before.append(sofar[start] - sofar[rows[row]])
                        after.append(sofar[end] - sofar[rows[row]])
                mixed = np.logaddexp.reduce(mixes, 0) - np.log(len(mixes))
                spelled = np.logaddexp.reduce(after, 0) - np.logaddexp.reduce(before, 0)
                places = pa.array(np.searchsorted(start, rows).astype(np.int32))
                rare = np.flatnonzero(~there[of[:-1]])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(rare, words.first).astype(np.int32)),
                    pa.array(own[of[:-1]][rare]))
                end_known = bool(there[last])
                size = np.bincount(np.repeat(np.arange(len(words.count)), words.count),
                                   words.end - words.start + 1, len(words.count)) + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.count + 1),
                     pa.array(np.rint(sums(there.astype(float))).astype(np.int64) + end_known),
                     pa.array(sums(base) + (base[last] if end_known else np.log10(0.1 / floor))),
                     pa.array(mixed), pa.array(size.astype(np.int64)), lists, part.column("learned"),
                     *(pa.ListArray.from_arrays(places, pa.array(x)) for x in (
                         context, stretch_hash, spelled.astype(np.float32)))],
                    ["doc_id", "n_tokens", "n_known", "base", "spelled", "size", "rare", "learned",
                     "contexts", "stretches", "costs"])

    (docs.select(F.col("doc_id").cast("bigint"), "text",
                 F.coalesce(learn, F.lit(False)).alias("learned"))
     .mapInArrow(score, "doc_id bigint, n_tokens bigint, n_known bigint, base double, "
                        "spelled double, size bigint, rare array<bigint>, learned boolean, "
                        "contexts array<bigint>, stretches array<int>, costs array<float>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/scores"))
    scored = spark.read.parquet(f"{folder}/scores")
    # Rare words look up their counts where the vocabulary is; none of them has a large share.
    rare = (scored.select("row", F.explode("rare").alias("hash"))
            .join(vocabulary.groupBy("hash").agg(F.sum("n").alias("n")), "hash", "left")
            .groupBy("row").agg(
                F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(floor))).alias("more"),
                F.count("n").alias("found")))
    total_log = F.col("spelled") + F.coalesce("gain", F.lit(0.0))
    return (scored.select("row", "doc_id", "n_tokens", "n_known", "base", "spelled", "size")
            .join(rare, "row", "left").join(log_gains(scored, folder), "row", "left")
            .select("doc_id", "n_tokens",
                    (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("bigint").alias("train_tokens"),
                    (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
                    (total_log / math.log(10)).alias("score"),
                    (-total_log / math.log(2) / F.col("size")).alias("bits_per_byte")))
