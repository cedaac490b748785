"""Language identification with error-correcting output codes.

Every language has a codeword of several bits.  A binary classifier per bit,
linear over hashed three-letter sequences, predicts that bit for a text, and the
language with the nearest codeword wins.  Since codewords differ in several
bits, single wrong bits do no harm.  The distance weighs each bit by how often
its classifier was right for that language in training, and counts a confident
wrong bit for more than a doubtful one.  Texts that lie about as near to a
second codeword are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from .textbytes import column_bytes, slices

BUCKET_BITS = 14
UNKNOWN = "und"
# Texts are counted in blocks of this many, which bounds the table of counts.
BLOCK = 64
# Parts in which the documents of a language are ranked before they are ranked together.
SHARES = 64

# Byte map: A-Z in lower case; other ASCII characters are no letters and count as spaces.
SPACE = 32
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = SPACE
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)


def feature_blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """For each ``BLOCK`` texts a table of features: a row per text, a column per bucket.

    A feature is the root of a sequence's share in the text, so that rows have
    length 1 and frequent sequences do not drown the others; texts without
    letters have only zeros.
    """
    data, at = column_bytes(column)
    data = LETTERS[data]
    before, after = np.roll(data, 1), np.roll(data, -1)
    filled = at[1:] > at[:-1]
    before[at[:-1][filled]] = after[at[1:][filled] - 1] = SPACE
    mixed = ((before.astype(np.uint32) << 16) | (data.astype(np.uint32) << 8) | after)
    bucket = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
    letters = np.flatnonzero(data != SPACE)
    first = np.searchsorted(letters, at)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    for k in range(0, len(column), BLOCK):
        end = min(k + BLOCK, len(column))
        own = slice(first[k], first[end])
        cell = ((row[own] - k) << BUCKET_BITS) + bucket[letters[own]]
        count = np.bincount(cell, minlength=(end - k) << BUCKET_BITS).reshape(end - k, -1)
        yield np.sqrt(count / np.maximum(np.diff(first[k:end + 1]), 1)[:, None]).astype("f4")


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """A codeword of signs (1 and -1) per language, far apart from each other.

    Up to five languages get every way to split them in two, which is the best
    code there is; more get the best of many random codes.
    """
    if languages <= 5:
        splits = np.arange(1, 1 << max(languages - 1, 0))
        return 1 - 2 * (splits[None, :] >> np.arange(languages)[:, None] & 1)
    random, bits = np.random.default_rng(seed), 8 * (languages - 1).bit_length()
    codes = [random.choice((-1, 1), (languages, bits)) for _ in range(200)]
    return min(codes, key=lambda code: (code @ code.T - 2 * bits * np.eye(languages)).max())


@dataclass
class LanguageModel:
    """Codewords of the languages, the bits' classifiers, and each bit's weight per language."""

    languages: list[str]
    code: np.ndarray
    classifier: np.ndarray
    bias: np.ndarray
    weight: np.ndarray

    def shares(self, features: np.ndarray) -> np.ndarray:
        """How near each text lies to each language's codeword, as shares of 1."""
        margin = (features @ self.classifier + self.bias)[:, None, :] * self.code
        loss = (np.logaddexp(0, -margin) * self.weight).sum(2)
        near = np.exp(loss.min(1, keepdims=True) - loss)
        return near / near.sum(1, keepdims=True)


def train(features: list[tuple[np.ndarray, np.ndarray]], spoken: list[str], visits: int = 20_000,
          rate: float = 20.0, batch: int = 32, seed: int = 12) -> LanguageModel:
    """Fit one logistic classifier per bit by gradient descent over shuffled batches.

    ``features`` has the buckets and values of each text.  Languages with few
    texts are drawn as often as the others.
    """
    languages = sorted(set(spoken))
    code = codewords(len(languages))
    number = np.array([languages.index(s) for s in spoken], np.int64)
    classifier, bias = np.zeros((1 << BUCKET_BITS, code.shape[1]), "f4"), np.zeros(code.shape[1], "f4")

    def table(rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), 1 << BUCKET_BITS), "f4")
        for k, row in enumerate(rows):
            out[k, features[row][0]] = features[row][1]
        return out

    random = np.random.default_rng(seed)
    chance = 1 / np.bincount(number)[number] / max(len(languages), 1) if len(number) else None
    steps = visits // batch if code.size else 0
    for step in range(steps):
        rows = random.choice(len(number), batch, p=chance)
        own, target = table(rows), code[number[rows]]
        error = target / (1 + np.exp(target * (own @ classifier + bias))) / batch
        now = rate * (1 - step / steps)
        classifier += (now * (own.T @ error)).astype("f4")
        bias += (now / 10 * error.sum(0)).astype("f4")
    # Share of right bits per language, so that bits which a language confuses count less.
    right = np.zeros(code.shape)
    for k in range(0, len(number), batch):
        rows = np.arange(k, min(k + batch, len(number)))
        np.add.at(right, number[rows], (table(rows) @ classifier + bias) * code[number[rows]] > 0)
    weight = (right + 1) / (np.bincount(number, minlength=len(languages))[:, None] + 1)
    return LanguageModel(languages, code, classifier, bias,
                         weight / weight.sum(1, keepdims=True) * code.shape[1])


def sample(docs: DataFrame, learn: Column, per_language: int) -> tuple[list, list[str]]:
    """Features and language of at most ``per_language`` documents of each language.

    Those with the smallest hash of their id are taken.  Whole texts are turned
    into counts on the executors; only these come to the driver.
    """
    order = F.xxhash64("doc_id")
    chosen = (docs.where(learn & F.col("lang").isNotNull())
              .select("doc_id", "lang", F.pmod(order, F.lit(SHARES)).alias("share")))
    # First among a share of each language, so that a common language is not ranked in one task.
    for group in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(order, "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= per_language)
    # Written, so that Spark knows how few they are and does not shuffle the texts to join them.
    path = new_work_dir(docs.sparkSession, "languages") + "/chosen"
    chosen.select("doc_id", F.col("lang").alias("spoken")).dropDuplicates(["doc_id"]).write.parquet(path)
    texts = (docs.select("doc_id", "text").join(docs.sparkSession.read.parquet(path), "doc_id")
             .dropDuplicates(["doc_id"]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [row for block in feature_blocks(part.column("text")) for row in block]
                there = [np.flatnonzero(row) for row in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("spoken"),
                     pa.array([k.astype("<u2").tobytes() for k in there], pa.binary()),
                     pa.array([row[k].tobytes() for row, k in zip(rows, there)], pa.binary())],
                    ["doc_id", "spoken", "buckets", "shares"])

    rows = texts.select("doc_id", "spoken", "text").mapInArrow(
        count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spoken string, "
               "buckets binary, shares binary").collect()
    rows = sorted((r for r in rows if r["buckets"]), key=lambda r: r["doc_id"])
    return ([(np.frombuffer(r["buckets"], "<u2"), np.frombuffer(r["shares"], "f4")) for r in rows],
            [r["spoken"] for r in rows])


def identify_languages(docs: DataFrame, learn: Column, per_language: int = 500,
                       lead: float = 0.2) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score and ambiguous.

    The classifiers learn from at most ``per_language`` documents of each
    language among those that ``learn`` (a condition on doc_id) selects and
    whose lang is known.  ``score`` (0 to 1) is the share of the nearest
    codeword; ``ambiguous`` marks texts whose second language comes within
    ``lead`` of it.  A null text or one without any letter is ``und`` with score
    0, as is every text if there was nothing to learn from.  Equal texts get
    equal results, and of equally near languages the first in order wins.  An
    empty table gives an empty result; other columns are ignored.
    """
    model = train(*sample(docs, learn, per_language))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                known = part.column("has_letter").to_numpy(zero_copy_only=False)
                best, score, second = (np.zeros(len(known), t) for t in (np.int64, float, float))
                if model.languages:
                    shares = np.concatenate([model.shares(x) for x in feature_blocks(part.column("text"))])
                    best, ranked = shares.argmax(1), np.sort(shares, 1)
                    score = ranked[:, -1]
                    second = ranked[:, -2] if shares.shape[1] > 1 else second
                names = np.array([*model.languages, UNKNOWN], object)
                best = np.where(known & bool(model.languages), best, len(model.languages))
                told = best < len(model.languages)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()),
                     pa.array(np.where(told, score, 0.0)), pa.array(told & (score - second < lead))],
                    ["doc_id", "lang_pred", "score", "ambiguous"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", "text", has_letter).mapInArrow(
        name, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, "
              "score double, ambiguous boolean")
