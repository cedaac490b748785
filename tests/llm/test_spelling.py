"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from tillroll.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced code point turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute(words):
    count = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    of = {w: [v for v in count if near(w, v)] for w in count}
    form = {}
    for w, others in of.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= 2 * count[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), count[w], len(of[w]), count.get(form[w], 0)) for w in count)


def found(spark, words):
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n long").repartition(3)
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0)
                  for r in spelling_variants(rows).collect())


def test_equals_a_comparison_of_all_pairs(spark):
    rng, words = random.Random(3), []
    for _ in range(400):  # few letters, so that runs of equal letters and ties are common
        words += ["".join(rng.choice("aabé") for _ in range(rng.randint(4, 7)))] * rng.randint(1, 12)
    words += ["a" * 100] * 9 + ["a" * 101] * 4 + ["a" * 64] * 3 + ["a" * 65] * 8 + [None, "", "alone"] * 3
    assert found(spark, words) == brute(words)


def test_forms_are_followed_to_the_last(spark):
    chain = ["abcdefgh", "abcdefgx", "abcdefyx", "abcdezyx", "abcdwzyx", "abcvwzyx"]
    words = [w for k, w in enumerate(chain) for _ in range(3 << k)]
    assert {r[2] for r in found(spark, words)} == {chain[-1]}
    assert found(spark, words) == brute(words)


def test_no_words_and_ratios_that_allow_circles(spark):
    assert found(spark, []) == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), ratio=1)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "It's ÀÉ-été\n2nd"), (2, None), (3, " 12 ")], "doc_id long, text string")
    assert sorted(map(tuple, letter_runs(docs).collect())) == sorted(
        [(1, "it"), (1, "s"), (1, "ÀÉ"), (1, "été"), (1, "nd")])
