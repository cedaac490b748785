"""Quality classifier over supervised subword embeddings.

A document is the average of learned vectors of its features: its words, its
character n-grams (as bytes, across word limits) and a marker for every word
that repeats the one before.  Features are hashed into a fixed number of
buckets.  A softmax over two classes sits on the average; vectors and output
weights are trained together by stochastic gradient descent in numpy.

Because the average and the output are both linear, each bucket's share in the
difference of the two class scores can be stored as one number, which is all
that scoring needs: a lookup per feature and a mean per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample
from .textbytes import Words, slices

BUCKET_BITS = 17
GRAMS = (3, 4)
REPEATED = 0  # the bucket of "same word as before"


def features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Streams of (buckets in text order, row offsets): words, repeats, character n-grams."""
    words = Words(column, lower=False)
    hashes = words.hashes()
    shift = np.uint64(64 - BUCKET_BITS)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.first[:-1][words.first[:-1] < len(same)]] = False
    again = np.flatnonzero(same)
    streams = [((hashes >> shift).astype(np.int32), words.first),
               (np.full(len(again), REPEATED, np.int32), np.searchsorted(again, words.first))]
    data = words.data.astype(np.uint32)
    for n in GRAMS:
        if len(data) < n:
            continue
        total = np.full(len(data) - n + 1, n, np.uint32)
        for k in range(n):
            total *= np.uint32(0x01000193)
            total ^= data[k:len(data) - n + 1 + k]
        total *= np.uint32(0x9E3779B1)
        # n-grams that begin in the last bytes of a row would reach into the next one.
        inside = np.ones(len(total), bool)
        for k in range(1, n):
            edge = words.at[1:] - k
            inside[edge[(edge >= 0) & (edge < len(total))]] = False
        begun = np.concatenate([[0], np.cumsum(inside)])
        streams.append(((total >> np.uint32(32 - BUCKET_BITS))[inside].astype(np.int32),
                        begun[np.minimum(words.at, len(total))]))
    return streams


class SubwordClassifier:
    """Hashed feature vectors and output weights of a two-class softmax."""

    def __init__(self, size: int = 8, seed: int = 5):
        random = np.random.default_rng(seed)
        self.vectors = random.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype("f4")
        self.output = np.zeros((size, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, texts: list[str], labels: list[int], visits: int = 12_000, rate: float = 2.0,
            batch: int = 16, seed: int = 6) -> SubwordClassifier:
        """Stochastic gradient descent over shuffled small batches with a falling rate.

        Small samples are gone through more often, so that about ``visits``
        documents are seen in all and at least every document twice.
        """
        random, target = np.random.default_rng(seed), np.eye(2, dtype="f4")[labels]
        epochs = max(2, -(-visits // max(len(texts), 1)))
        steps = epochs * -(-len(texts) // batch)
        if len(set(labels)) < 2:  # nothing to tell apart: the one label, or an even chance
            self.bias[:] = 4 * target[0] if labels else 0
            return self
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                streams = features(pa.array([texts[k] for k in rows]))
                row = np.concatenate([np.repeat(np.arange(len(rows)), np.diff(offset))
                                      for _, offset in streams])
                bucket = np.concatenate([b for b, _ in streams]).astype(np.int64)
                # One entry per document and feature, weighted by its share of the features.
                pair, count = np.unique((row << BUCKET_BITS) + bucket, return_counts=True)
                row, bucket = pair >> BUCKET_BITS, pair & ((1 << BUCKET_BITS) - 1)
                share = (count / np.maximum(np.bincount(row, count, len(rows)), 1)[row]).astype("f4")
                mean = np.stack([np.bincount(row, self.vectors[bucket, d] * share, len(rows))
                                 for d in range(self.vectors.shape[1])], 1).astype("f4")
                logits = mean @ self.output + self.bias
                chance = np.exp(logits - logits.max(1, keepdims=True))
                chance /= chance.sum(1, keepdims=True)
                error = (chance - target[rows]) / len(rows)
                now = rate * (1 - step / steps)
                back = error @ self.output.T
                self.output -= now * (mean.T @ error)
                self.bias -= now * error.sum(0)
                # Frequent features gather their steps; a document's own share scales each.
                np.subtract.at(self.vectors, bucket, (now * len(rows)) * share[:, None] * back[row])
                step += 1
        return self

    def bucket_scores(self) -> tuple[np.ndarray, float]:
        """Share of each bucket in (score of class 1 - score of class 0), and the constant."""
        difference = self.output[:, 1] - self.output[:, 0]
        return self.vectors @ difference, float(self.bias[1] - self.bias[0])


def chances(column: pa.Array, weight: np.ndarray, constant: float) -> np.ndarray:
    """Probability of class 1 for each text of a column."""
    total, count = np.zeros(len(column)), np.zeros(len(column))
    for bucket, offset in features(column):
        running = np.concatenate([[0.0], np.cumsum(weight[bucket], dtype=np.float64)])
        total += running[offset[1:]] - running[offset[:-1]]
        count += np.diff(offset)
    return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + constant)))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.3,
                  per_class: int = 2500) -> DataFrame:
    """The rows of ``docs`` with ``score`` (0 to 1, higher: label 1 likelier) and ``predicted``.

    The classifier learns ``labels.quality`` from at most ``per_class``
    documents of each label among those that ``learn`` (a condition on doc_id)
    selects, and scores every whole text.  A null or empty text gets the
    classifier's constant.  With no usable labels every score is 0.5.  Repeated
    rows get equal scores.  Input columns stay and come as one struct ``row``,
    so their names cannot clash with the new ones.
    """
    sample = labelled_sample(docs, labels, "quality", learn, per_class)
    model = SubwordClassifier().fit([t for t, _ in sample], [y for _, y in sample])
    shared = docs.sparkSession.sparkContext.broadcast(model.bucket_scores())
    carried = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["text"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, constant = shared.value
        for batch in batches:
            for part in slices(batch):
                found = pa.array(chances(part.column("text"), weight, constant))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), found,
                     pc.cast(pc.greater_equal(found, threshold), pa.int32())],
                    ["row", "score", "predicted"])

    kind = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).schema[0].dataType
    return carried.mapInArrow(score, f"row {kind.simpleString()}, score double, predicted int")
