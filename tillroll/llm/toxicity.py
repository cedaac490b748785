"""Toxicity from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: letters of other scripts that look like Latin ones and
digits that stand for letters become those letters, so disguised words match.
The lexicon is learned from labelled documents.  Its entries are beginnings of
words with the weight of evidence that they bring; of several entries that
match at a word the longest counts, so a harmless longer word can overrule a
stem.  Exception phrases are longer entries of weight zero that end with a word.  The weights found
in a text are set against its length, and a logistic function learned from the
same documents turns them into a score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample

# Letters of other scripts and digits, each followed by the Latin letter it passes for.
LOOKALIKES = ("аa вb еe ёe кk мm нh оo рp сc тt уy хx іi јj ѕs ԁd ɡg "
              "αa βb εe ιi κk νv οo ρp τt υu χx ıi ℓl "
              "0o 1i 3e 4a 5s 7t 8b @a")
FOLD = {ord(pair[0]): pair[1] for pair in LOOKALIKES.split()}
FOLD |= {0xFF41 + k: chr(97 + k) for k in range(26)}  # full-width letters
# Latin letters with an accent, and accents that follow their letter.
FOLD |= {c: base for c in range(0xE0, 0x250)
         if (base := unicodedata.normalize("NFD", chr(c))[0]).isascii()}
FOLD |= dict.fromkeys(range(0x300, 0x370), None)
FOLD |= dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060], None)  # invisible characters

# Phrases in which words of the lexicon are harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish",
              "clownfish", "class clown")

_between_words = re.compile(r"[\W_]+")


def folded(text: str | None) -> str:
    """Lower-case text with lookalikes replaced and one space before and after each word."""
    return f" {_between_words.sub(' ', (text or '').lower().translate(FOLD)).strip()} "


def apart(text: str) -> str:
    """A folded text in which every word has a space of its own on both sides."""
    return text.replace(" ", "  ")


def beginnings(text: str, least: int = 4) -> set[str]:
    """Beginnings of the words of a folded text, whole words included."""
    return {word[:k] for word in set(text.split()) for k in range(min(least, len(word)), len(word) + 1)
            if len(word) >= 3 and len(word) <= 40}


@dataclass
class Lexicon:
    """Weights of word beginnings, exception phrases, and the logistic function on top."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    logistic: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for word, weight in self.weights.items():
            found.add_word(f" {word}", weight)
        for phrase in self.exceptions:
            found.add_word(apart(folded(phrase))[1:-1], 0.0)
        found.make_automaton()
        return found


def evidence(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float, float]:
    """Measures of a folded text: weight per word, total weight and greatest weight, damped."""
    weights = [weight for _, weight in automaton.iter_long(apart(text))]
    total = max(sum(weights), 0.0)
    words = text.count(" ")
    return (float(np.log1p(100 * total / (words + 20))), float(np.log1p(total)),
            max(weights, default=0.0))


def learn_lexicon(sample: list[tuple[str, int]], exceptions: tuple[str, ...] = EXCEPTIONS,
                  least_weight: float = 1.5) -> Lexicon:
    """Lexicon and logistic function from (text, label) pairs."""
    texts = [(folded(text), label) for text, label in sample]
    there, clean = Counter(), Counter()
    for text, label in texts:
        if label:
            there.update(beginnings(text))
    there = Counter({w: n for w, n in there.items() if n > 1})
    for text, label in texts:
        if not label:
            clean.update(beginnings(text) & there.keys())
    toxic = sum(label for _, label in texts)
    others = len(texts) - toxic
    if not toxic or not others:
        return Lexicon({}, exceptions)
    # Counts are taken at the cautious end of their range, so chance finds weigh little.
    weights = {w: float(np.log(max(n - 1.64 * n ** 0.5, 0.05) / toxic)
                        - np.log((clean[w] + 1) / (others + 1))) for w, n in there.items()}
    # Longer entries matter only where they differ from the beginning they extend.
    kept: dict[str, float] = {}
    for word in sorted(weights, key=len):
        shorter = next((kept[word[:k]] for k in range(len(word) - 1, 2, -1) if word[:k] in kept),
                       None)
        if shorter is None and weights[word] >= least_weight or (
                shorter is not None and abs(weights[word] - shorter) > 0.7):
            kept[word] = max(weights[word], 0.0)
    lexicon = Lexicon(kept, exceptions)
    automaton = lexicon.automaton()
    x = np.array([(*evidence(text, automaton), 1.0) for text, _ in texts])
    y = np.array([label for _, label in texts], float)
    share = np.where(y == 1, 0.5 / toxic, 0.5 / others)  # both labels weigh the same
    w = np.zeros(4)
    for _ in range(50):  # Newton steps with a small penalty
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (share * (p - y)) + 1e-3 * w
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(4)
        w -= np.linalg.solve(curve, slope)
    lexicon.logistic = tuple(map(float, w))
    return lexicon


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, threshold: float = 0.7,
                   per_class: int = 2500, exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """Score of every document (0 to 1, higher: toxic likelier) and ``predicted``.

    The lexicon is learned from ``labels.toxic`` of at most ``per_class``
    documents of each label among those that ``learn`` (a condition on doc_id)
    selects; whole texts are scored.  Words of the lexicon are harmless in the
    phrases ``exceptions``, which count only as whole words.  A null or empty
    text scores as one without any listed word, and without usable labels every
    score is 0.5.  Repeated rows get equal scores.  Columns other than doc_id and
    text are ignored.
    """
    lexicon = learn_lexicon(labelled_sample(docs, labels, "toxic", learn, per_class), exceptions)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        automaton, logistic = lexicon.automaton(), np.array(lexicon.logistic)
        for batch in batches:
            x = np.array([(*evidence(folded(text.as_py()), automaton), 1.0)
                          for text in batch.column("text")]).reshape(-1, 4)
            found = pa.array(1 / (1 + np.exp(-x @ logistic)))
            yield pa.RecordBatch.from_arrays(
                [pc.cast(batch.column("doc_id"), pa.int64()), found,
                 pc.cast(pc.greater_equal(found, threshold), pa.int32())],
                ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, score double, predicted int")
